WITH days AS (
    SELECT network, campaign_name, date, money::DOUBLE AS spend FROM ${campaign_days}
), levels AS (
    SELECT network, campaign_name, median(spend) AS median_spend
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 15
), spreads AS (
    SELECT network, campaign_name, median_spend, median(abs(spend - median_spend)) AS spread
    FROM days JOIN levels USING (network, campaign_name)
    GROUP BY ALL
)
SELECT network, campaign_name, date, spend, median_spend,
       (spend - median_spend) / (1.4826 * spread) AS score
FROM days JOIN spreads USING (network, campaign_name)
WHERE spread > 0 AND abs(score) > 3.5
