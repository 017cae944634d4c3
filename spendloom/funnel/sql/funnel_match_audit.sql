SELECT date, network,
       coalesce(sum(money) FILTER (installs > 0), 0)::DOUBLE AS matched_spend,
       coalesce(sum(money) FILTER (installs = 0), 0)::DOUBLE AS spend_without_installs,
       sum(if(money IS NULL, 0, installs))::BIGINT AS matched_installs,
       sum(if(money IS NULL, installs, 0))::BIGINT AS installs_without_spend,
       matched_installs / nullif(sum(installs), 0) AS install_match_rate
FROM ${built_rows}
GROUP BY date, network
