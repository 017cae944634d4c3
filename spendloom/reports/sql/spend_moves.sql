-- Every ad set's exact spend on each day and on the day before.
WITH days AS ${adset_days}
SELECT report_day, network, campaign_name, adset_name, before.money AS money_prev,
       today.money AS money_curr, today.money - before.money AS money_change
FROM (SELECT *, date AS report_day FROM days) today
FULL JOIN (SELECT *, date + 1 AS report_day FROM days) before
USING (report_day, network, campaign_name, adset_name)
