-- The rows of each account-day's latest good response.
SELECT *
FROM ${good_rows}
QUALIFY rank() OVER (
    PARTITION BY network, account_key, date ORDER BY fetched_at DESC, response_id DESC
) = 1
