-- The ad sets that compete in the report day's rankings.
SELECT network, campaign_name, adset_name,
       sum(money)::DOUBLE AS spend,
       spend / sum(n_installs) AS cpi,
       4.17 * sum(worth)::DOUBLE / sum(n_installs) AS ultv,
       ultv - cpi AS roas
FROM ${adset_days}
WHERE date BETWEEN DATE '2024-01-24' AND DATE '2024-02-01'
GROUP BY network, campaign_name, adset_name
HAVING sum(n_installs) > 30
