WITH billed AS (
    SELECT date, network, campaign_name, coalesce(sum(money), 0) AS money
    FROM ${standing_rows}
    GROUP BY ALL
), booked AS (
    SELECT date, network, campaign_name, coalesce(sum(spend::DECIMAL(30, 6)), 0) AS money
    FROM funnel
    WHERE network IN ('facebook', 'iron_source', 'digital_turbine', 'pinsight')
    GROUP BY ALL
)
SELECT coalesce(v.date, f.date) AS date,
       coalesce(v.network, f.network) AS network,
       coalesce(v.campaign_name, f.campaign_name) AS campaign_name,
       v.money::DOUBLE AS vendor_spend,
       f.money::DOUBLE AS funnel_spend,
       (coalesce(f.money, 0) - coalesce(v.money, 0))::DOUBLE AS difference,
       CASE WHEN f.money IS NULL THEN 'vendor_only'
            WHEN v.money IS NULL THEN 'funnel_only'
            WHEN abs(f.money - v.money) < 0.01 THEN 'match'
            ELSE 'differs' END AS status
FROM billed v
FULL JOIN booked f
  ON v.date = f.date AND v.network = f.network
 AND v.campaign_name IS NOT DISTINCT FROM f.campaign_name
