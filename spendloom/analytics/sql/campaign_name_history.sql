WITH starts AS (
    SELECT network, campaign_id, date AS valid_from, max(s.campaign_name) AS name
    FROM ${standing_rows} s
    WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL
    GROUP BY network, campaign_id, date
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY network, campaign_id ORDER BY date)
)
SELECT network, campaign_id, name AS campaign_name, valid_from,
       lead(valid_from) OVER (PARTITION BY network, campaign_id ORDER BY valid_from) AS valid_to
FROM starts
