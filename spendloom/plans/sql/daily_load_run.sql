WITH accounts AS (
    SELECT network, account_key, bool_or(verdict = 'ok') AS loaded,
           count(*) FILTER (verdict <> 'ok') AS rejected
    FROM ${response_verdicts}
    WHERE ds = DATE '2024-02-07'
    GROUP BY ALL
), stored AS (
    SELECT network, account_key, count(*) AS row_count, sum(money) AS money
    FROM ${standing_rows}
    WHERE date = DATE '2024-02-07'
    GROUP BY ALL
)
SELECT network,
       count(*) FILTER (loaded) AS accounts_loaded,
       count(*) FILTER (NOT loaded) AS accounts_failed,
       coalesce(sum(rejected), 0)::BIGINT AS responses_rejected,
       coalesce(sum(row_count), 0)::BIGINT AS row_count,
       coalesce(sum(money), 0)::DOUBLE AS spend
FROM unnest(['facebook', 'iron_source', 'digital_turbine', 'pinsight']) AS networks(network)
LEFT JOIN accounts USING (network)
LEFT JOIN stored USING (network, account_key)
GROUP BY network
