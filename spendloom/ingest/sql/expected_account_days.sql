-- Each account with each day of the pull range on which it is open.
SELECT network, account_key, day::DATE AS ds
FROM ad_accounts
JOIN generate_series(DATE '2023-12-04', DATE '2024-02-11', INTERVAL 1 DAY) AS days(day)
  ON day >= first_day AND (last_day IS NULL OR day <= last_day)
