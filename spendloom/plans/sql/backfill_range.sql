WITH calendar AS (
    SELECT unnest(['facebook', 'iron_source', 'digital_turbine', 'pinsight']) AS network,
           day::DATE AS date
    FROM generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY) AS days(day)
)
SELECT network, date, count(DISTINCT account_key) AS accounts, count(account_key) AS row_count,
       coalesce(sum(money), 0)::DOUBLE AS spend
FROM calendar LEFT JOIN ${standing_rows} USING (network, date)
GROUP BY network, date
