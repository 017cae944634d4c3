WITH countries AS (
    SELECT date_trunc('week', date)::DATE AS week_start, network, country_code,
           coalesce(sum(money), 0) AS money, coalesce(sum(n_installs), 0) AS n
    FROM ${parsed_funnel}
    WHERE network IS NOT NULL
    GROUP BY 1, 2, 3
), networks AS (
    SELECT c.week_start, c.network, sum(c.money)::DOUBLE / nullif(sum(c.n), 0) AS cpi,
           coalesce(sum(c.money::DOUBLE - c.n * p.money::DOUBLE / p.n), 0) / nullif(sum(c.n), 0)
               AS surcharge
    FROM countries c
    LEFT JOIN countries p
      ON p.network = c.network AND p.country_code IS NOT DISTINCT FROM c.country_code
     AND p.week_start = c.week_start - 7 AND p.n <> 0
    GROUP BY c.week_start, c.network
)
SELECT c.week_start, c.network, p.cpi AS cpi_prev, c.cpi,
       if(p.cpi IS NULL, NULL, c.surcharge) AS price_effect,
       c.cpi - p.cpi - c.surcharge AS mix_effect
FROM networks c
LEFT JOIN networks p ON p.network = c.network AND p.week_start = c.week_start - 7
