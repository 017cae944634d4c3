WITH answers AS (
    SELECT *, row_number() OVER (
        PARTITION BY network, account_key, ds ORDER BY fetched_at, response_id
    ) AS attempt
    FROM ${response_verdicts}
), requests AS (
    SELECT r.network, r.ds AS date, r.account_key, r.response_id,
           count(a.response_id) AS rejected
    FROM ${report_api_source} r
    LEFT JOIN answers a
      ON a.network = r.network AND a.account_key = r.account_key AND a.ds = r.ds
     AND a.verdict <> 'ok' AND a.attempt <= r.attempts
    GROUP BY ALL
), stored AS (
    SELECT response_id, count(*) AS row_count, sum(money) AS money FROM ${good_rows} GROUP BY ALL
), calendar AS (
    SELECT unnest(['facebook', 'iron_source', 'digital_turbine', 'pinsight']) AS network,
           day::DATE AS date
    FROM generate_series(DATE '2023-12-04', DATE '2024-02-11', INTERVAL 1 DAY) AS days(day)
)
SELECT network, date,
       count(response_id) AS accounts_loaded,
       count(*) FILTER (response_id IS NULL AND rejected > 0) AS accounts_failed,
       coalesce(sum(rejected), 0)::BIGINT AS responses_rejected,
       coalesce(sum(row_count), 0)::BIGINT AS row_count,
       coalesce(sum(money), 0)::DOUBLE AS spend
FROM calendar LEFT JOIN requests USING (network, date) LEFT JOIN stored USING (response_id)
GROUP BY network, date
