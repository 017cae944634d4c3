WITH days AS (
    SELECT network, campaign_name, ln(money::DOUBLE) AS x, ln(n_installs) AS y
    FROM ${campaign_days}
    WHERE money > 0 AND n_installs > 0
), fits AS (
    SELECT network, campaign_name, count(*) AS day_count, avg(x) AS mean_x, avg(y) AS mean_y,
           if(count(DISTINCT y) > 1, covar_pop(x, y) / var_pop(x), 0) AS elasticity,
           if(count(DISTINCT y) > 1, corr(x, y) ** 2, NULL) AS r_squared
    FROM days
    GROUP BY network, campaign_name
    HAVING count(*) >= 15 AND count(DISTINCT x) > 1
)
SELECT network, campaign_name, day_count, mean_y - elasticity * mean_x AS intercept,
       elasticity, r_squared
FROM fits
