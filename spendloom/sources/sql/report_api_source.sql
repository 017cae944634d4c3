WITH requests AS (
    SELECT *, if(network = 'pinsight', 3, 1) AS allowed FROM ${expected_account_days}
), answers AS (
    SELECT *, row_number() OVER (
        PARTITION BY network, account_key, ds ORDER BY fetched_at, response_id
    ) AS attempt
    FROM ${response_verdicts}
)
SELECT r.network, r.account_key, r.ds,
       coalesce(min(attempt), min(allowed))::INTEGER AS attempts,
       arg_min(response_id, attempt) AS response_id,
       arg_min(body, attempt) AS body
FROM requests r
LEFT JOIN answers a
  ON a.network = r.network AND a.account_key = r.account_key AND a.ds = r.ds
 AND a.verdict = 'ok' AND a.attempt <= r.allowed
GROUP BY r.network, r.account_key, r.ds
