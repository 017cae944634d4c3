SELECT report_day, network,
       sum(money)::DOUBLE AS spend,
       sum(n_installs)::BIGINT AS installs,
       spend / nullif(installs, 0) AS cpi,
       3.04 * sum(worth)::DOUBLE / nullif(installs, 0) AS ultv,
       ultv - cpi AS roas,
       sum(n_retained)::DOUBLE / nullif(installs, 0) AS d7_rr,
       spend / nullif(sum(n_retained), 0) AS cpd7
FROM (SELECT DISTINCT date AS report_day FROM funnel)
JOIN ${accepted_funnel} ON date BETWEEN report_day - 25 AND report_day - 8
GROUP BY report_day, network
