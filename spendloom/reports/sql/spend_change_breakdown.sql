SELECT report_day, network,
       coalesce(sum(money_curr) FILTER (money_prev IS NULL), 0)::DOUBLE AS started,
       coalesce(-sum(money_prev) FILTER (money_curr IS NULL), 0)::DOUBLE AS stopped,
       coalesce(sum(money_change) FILTER (money_change > 0), 0)::DOUBLE AS raised,
       coalesce(sum(money_change) FILTER (money_change < 0), 0)::DOUBLE AS lowered,
       (coalesce(sum(money_curr), 0) - coalesce(sum(money_prev), 0))::DOUBLE AS total_change
FROM ${spend_moves}
WHERE report_day IN (SELECT date FROM funnel)
GROUP BY report_day, network
