SELECT report_day, position, network, money::DOUBLE AS spend, n_installs AS installs,
       money::DOUBLE / nullif(n_installs, 0) AS cpi
FROM ${overview_lines}
