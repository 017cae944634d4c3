SELECT network, campaign_name, adset_name, report_day AS date, money_prev::DOUBLE AS spend_prev,
       money_curr::DOUBLE AS spend_curr, money_change::DOUBLE AS spend_change
FROM ${spend_moves}
WHERE abs(money_change) >= 100
