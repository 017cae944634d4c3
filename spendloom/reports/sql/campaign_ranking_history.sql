WITH scored AS (
    SELECT report_day, network, campaign_name, adset_name,
           sum(money)::DOUBLE AS spend,
           spend / sum(n_installs) AS cpi,
           4.17 * sum(worth)::DOUBLE / sum(n_installs) AS ultv,
           ultv - cpi AS roas
    FROM (SELECT DISTINCT date AS report_day FROM funnel)
    JOIN ${adset_days} ON date BETWEEN report_day - 14 AND report_day - 6
    GROUP BY report_day, network, campaign_name, adset_name
    HAVING sum(n_installs) > 30
)
SELECT report_day, ranking,
       row_number() OVER (
           PARTITION BY report_day, ranking
           ORDER BY direction * roas, network, campaign_name, adset_name
       )::INTEGER AS position,
       network, campaign_name, adset_name, spend, cpi, ultv, roas
FROM (SELECT *, unnest(['best', 'worst']) AS ranking, unnest([-1, 1]) AS direction FROM scored)
QUALIFY position <= 10
