SELECT row_number() OVER ranked AS position, network, campaign_name, sum(money)::DOUBLE AS spend,
       spend / (sum(sum(money)) OVER ())::DOUBLE AS spend_share,
       (sum(sum(money)) OVER ranked)::DOUBLE / (sum(sum(money)) OVER ())::DOUBLE AS cumulative_share
FROM ${campaign_days}
GROUP BY network, campaign_name
HAVING sum(money) > 0
WINDOW ranked AS (ORDER BY sum(money) DESC, network, campaign_name)
