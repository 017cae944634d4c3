-- Each edition's day once for every grain, with the first day of its period.
SELECT *, unnest(['daily', 'weekly', 'monthly']) AS granularity,
       unnest([date, date_trunc('week', date), date_trunc('month', date)])::DATE AS period
FROM ${edition_days}
