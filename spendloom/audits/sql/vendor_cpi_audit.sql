SELECT account_key, campaign_id, count(*) AS rows_checked,
       count(*) FILTER (r.cpi IS NULL) AS cpi_missing,
       count(*) FILTER (
           spend::DECIMAL(18, 9) NOT BETWEEN (r.cpi::DECIMAL(17, 9) - 0.01) * install_count
                                         AND (r.cpi::DECIMAL(17, 9) + 0.01) * install_count
       ) AS cpi_wrong,
       sum(spend) / sum(install_count) AS cpi
FROM ${load_digital_turbine} r
WHERE spend IS NOT NULL AND install_count > 0
GROUP BY account_key, campaign_id
