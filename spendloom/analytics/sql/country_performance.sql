WITH sums AS (
    SELECT date_trunc('week', date)::DATE AS week_start, network, country_code,
           coalesce(sum(money), 0) AS money, coalesce(sum(clicks), 0)::BIGINT AS clicks,
           coalesce(sum(installs), 0)::BIGINT AS installs
    FROM ${standing_rows}
    WHERE network IN ('iron_source', 'digital_turbine')
    GROUP BY 1, 2, 3
)
SELECT week_start, network, country_code, money::DOUBLE AS spend, clicks, installs,
       spend / nullif(installs, 0) AS cpi,
       installs / nullif(clicks, 0) AS install_rate,
       spend / nullif(sum(money) OVER (PARTITION BY week_start, network), 0)::DOUBLE AS spend_share
FROM sums
