-- Each day's ten largest moves.
SELECT report_day,
       row_number() OVER (
           PARTITION BY report_day
           ORDER BY abs(money_change) DESC NULLS LAST, money_change DESC,
                    network, campaign_name, adset_name
       )::INTEGER AS position,
       network, campaign_name, adset_name, money_prev::DOUBLE AS spend_prev,
       money_curr::DOUBLE AS spend_curr, money_change::DOUBLE AS spend_change
FROM ${spend_moves}
QUALIFY position <= 10
