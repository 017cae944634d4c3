SELECT date, network,
       coalesce(sum(money) FILTER (NOT is_late), 0)::DOUBLE AS spend_reported,
       coalesce(sum(money), 0)::DOUBLE AS spend_final,
       coalesce(sum(n_installs) FILTER (NOT is_late), 0) AS installs_reported,
       coalesce(sum(n_installs), 0) AS installs_final,
       count(*) FILTER (is_late) AS late_rows,
       max(loaded_at) AS complete_at
FROM (SELECT *, loaded_at > (date + 1) + TIME '12:30:00' AS is_late FROM ${parsed_funnel})
WHERE network IS NOT NULL
GROUP BY date, network
