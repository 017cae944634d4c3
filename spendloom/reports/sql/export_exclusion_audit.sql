SELECT date,
       CASE WHEN network IS NULL THEN 'null_network'
            WHEN contains(network, 'liftoff') THEN 'network_pattern'
            WHEN campaign_name IN ('blocked_a', 'blocked_b') THEN 'blocked_campaign'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count,
       coalesce(sum(spend::DECIMAL(30, 6)), 0)::DOUBLE AS spend
FROM funnel
GROUP BY ALL
