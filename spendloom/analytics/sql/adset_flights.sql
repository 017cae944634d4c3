WITH active AS (
    SELECT *, date - lag(date) OVER adset - 1 AS gap
    FROM ${adset_days}
    WHERE money > 0
    WINDOW adset AS (PARTITION BY network, campaign_name, adset_name ORDER BY date)
), flights AS (
    SELECT *, max(date) FILTER (gap IS DISTINCT FROM 0) OVER adset AS first_day
    FROM active
    WINDOW adset AS (PARTITION BY network, campaign_name, adset_name ORDER BY date)
)
SELECT network, campaign_name, adset_name, first_day, max(date) AS last_day,
       count(*)::INTEGER AS day_count, sum(money)::DOUBLE AS spend, sum(n_installs) AS installs,
       (max(gap) FILTER (date = first_day))::INTEGER AS idle_days_before
FROM flights
GROUP BY network, campaign_name, adset_name, first_day
