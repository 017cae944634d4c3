WITH sums AS (
    SELECT network, campaign_name, adset_name, sum(money)::DOUBLE AS spend,
           sum(n_installs) AS installs, sum(worth)::DOUBLE AS total_predicted_value
    FROM ${adset_days}
    WHERE date <= DATE '2024-01-30'
    GROUP BY network, campaign_name, adset_name
)
SELECT *,
       spend / nullif(total_predicted_value, 0) AS break_even_multiplier,
       CASE WHEN least(3.04 * total_predicted_value, 4.17 * total_predicted_value) >= spend
                THEN 'pays'
            WHEN greatest(3.04 * total_predicted_value, 4.17 * total_predicted_value) < spend
                THEN 'loses'
            ELSE 'disputed' END AS verdict
FROM sums
