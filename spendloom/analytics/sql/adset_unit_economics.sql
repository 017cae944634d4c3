SELECT network, campaign_name, adset_name,
       sum(money)::DOUBLE AS spend,
       sum(n_installs) AS installs,
       sum(n_retained) AS d7_retained,
       4.17 * sum(worth)::DOUBLE AS projected_ltv,
       spend / nullif(installs, 0) AS cpi,
       projected_ltv / nullif(installs, 0) AS ultv,
       ultv - cpi AS roas,
       d7_retained / nullif(installs, 0) AS d7_rr,
       spend / nullif(d7_retained, 0) AS cpd7
FROM ${adset_days}
WHERE date <= DATE '2024-01-30'
GROUP BY network, campaign_name, adset_name
