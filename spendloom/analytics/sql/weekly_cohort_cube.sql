SELECT grouping(week_start, network, country_code)::INTEGER AS rolled_up,
       week_start, network, country_code,
       coalesce(sum(money), 0)::DOUBLE AS spend,
       coalesce(sum(n_installs), 0) AS installs,
       spend / nullif(installs, 0) AS cpi,
       coalesce(sum(n_retained), 0) / nullif(installs, 0) AS d7_rr,
       3.04 * coalesce(sum(worth), 0)::DOUBLE / nullif(installs, 0) AS ultv,
       ultv - cpi AS roas
FROM (
    SELECT date_trunc('week', date)::DATE AS week_start, network, country_code,
           money, n_installs, n_retained, worth
    FROM ${parsed_funnel}
    WHERE date <= DATE '2024-01-30'
)
GROUP BY CUBE (week_start, network, country_code)
HAVING count(*) > 0
