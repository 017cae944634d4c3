WITH paid AS (
    SELECT date, coalesce(sum(money), 0)::DOUBLE AS spend,
           coalesce(sum(n_installs), 0) AS paid_installs
    FROM ${parsed_funnel}
    WHERE network IS NOT NULL
    GROUP BY date
), audience AS (
    SELECT date, coalesce(sum(installs), 0)::BIGINT AS total_installs,
           coalesce(sum(lasting), 0)::BIGINT AS lasting
    FROM ${parsed_segments}
    WHERE edition = 'en_US'
    GROUP BY date
)
SELECT date, spend, paid_installs, total_installs, mhu_installs,
       paid_installs / nullif(total_installs, 0) AS paid_share,
       spend / nullif(total_installs, 0) AS blended_cpi,
       spend / nullif(mhu_installs, 0) AS cost_per_mhu
FROM paid
FULL JOIN audience USING (date)
LEFT JOIN (SELECT date - 27 AS date, lasting AS mhu_installs FROM audience) USING (date)
