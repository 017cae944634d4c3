WITH days AS ${campaign_days}
SELECT d.network, d.campaign_name, d.date, d.money::DOUBLE AS spend,
       (sum(e.money) FILTER (e.date > d.date - 7))::DOUBLE AS spend_7d,
       sum(e.n_installs) FILTER (e.date > d.date - 7) AS installs_7d,
       spend_7d / nullif(installs_7d, 0) AS cpi_7d,
       (sum(e.money) FILTER (e.date >= date_trunc('month', d.date)))::DOUBLE AS spend_mtd
FROM days d
JOIN days e ON e.network = d.network AND e.campaign_name = d.campaign_name AND e.date <= d.date
GROUP BY d.network, d.campaign_name, d.date, d.money
