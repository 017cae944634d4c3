SELECT date, network, count(*) AS row_count,
       coalesce(sum(money), 0)::DOUBLE AS spend,
       coalesce(sum(n_installs), 0) AS installs,
       coalesce(sum(money), 0)::DOUBLE / nullif(sum(n_installs), 0) AS cpi
FROM ${parsed_funnel}
WHERE network IS NOT NULL
GROUP BY date, network
