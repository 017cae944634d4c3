WITH days AS (
    SELECT * FROM ${adset_days} WHERE date <= DATE '2024-02-07'
), last_installs AS (
    SELECT network, campaign_name, adset_name,
           max(date) FILTER (n_installs > 0) AS last_install_day,
           max(date) FILTER (n_installs > 0 OR counted_rows < row_count) AS before_run
    FROM days
    GROUP BY ALL
)
SELECT network, campaign_name, adset_name, last_install_day,
       min(date) FILTER (money > 0) AS first_day, max(date) FILTER (money > 0) AS last_day,
       count(*) FILTER (money > 0) AS spending_days, sum(money)::DOUBLE AS spend
FROM days JOIN last_installs USING (network, campaign_name, adset_name)
WHERE date > coalesce(before_run, DATE '-infinity')
GROUP BY network, campaign_name, adset_name, last_install_day
HAVING sum(money) > 0 AND spending_days >= 3
