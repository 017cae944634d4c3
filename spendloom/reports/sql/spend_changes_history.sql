SELECT * FROM ${largest_spend_moves} WHERE report_day IN (SELECT date FROM funnel)
