WITH campaigns AS (
    SELECT network, account_key, date AS ds, response_id, campaign_id,
           dense_rank() OVER (
               PARTITION BY network, account_key, date ORDER BY fetched_at, response_id
           ) AS pull,
           coalesce(sum(money), 0) AS money
    FROM ${good_rows}
    GROUP BY network, account_key, date, fetched_at, response_id, campaign_id
), before AS (
    SELECT network, account_key, ds, later.response_id, campaign_id, money
    FROM campaigns
    JOIN (
        SELECT DISTINCT network, account_key, ds, response_id, pull - 1 AS pull FROM campaigns
    ) later
    USING (network, account_key, ds, pull)
)
SELECT coalesce(a.network, b.network) AS network,
       coalesce(a.account_key, b.account_key) AS account_key,
       coalesce(a.ds, b.ds) AS ds,
       coalesce(a.response_id, b.response_id) AS response_id,
       coalesce(a.campaign_id, b.campaign_id) AS campaign_id,
       CASE WHEN b.money IS NULL THEN 'added' WHEN a.money IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       b.money::DOUBLE AS spend_before,
       a.money::DOUBLE AS spend_after
FROM (SELECT * FROM campaigns WHERE pull > 1) a
FULL JOIN before b
  ON a.response_id = b.response_id AND a.campaign_id IS NOT DISTINCT FROM b.campaign_id
WHERE a.money IS DISTINCT FROM b.money
