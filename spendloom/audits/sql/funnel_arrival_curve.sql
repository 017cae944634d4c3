WITH delays AS (
    SELECT network, (loaded_at::DATE - date)::INTEGER AS days_after, count(*) AS row_count,
           coalesce(sum(spend::DECIMAL(30, 6)), 0) AS money
    FROM funnel
    WHERE network IS NOT NULL
    GROUP BY ALL
)
SELECT network, days_after, row_count, money::DOUBLE AS spend,
       (sum(money) OVER (PARTITION BY network ORDER BY days_after))::DOUBLE
           / nullif(sum(money) OVER (PARTITION BY network), 0)::DOUBLE AS arrived_share
FROM delays
