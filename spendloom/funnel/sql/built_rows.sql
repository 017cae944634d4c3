-- Spend and attributed outcomes at the grain that each network bills by.
WITH billed AS (
    SELECT date, network, campaign_name, adset_name, country_code,
           sum(spend::DECIMAL(30, 6)) AS money, max(fetched_at) AS fetched_at
    FROM (FROM ${standing_rows} UNION ALL BY NAME FROM other_network_spend)
    GROUP BY ALL
), attributed AS (
    SELECT date, network, billed_campaign, billed_adset, billed_country,
           count(*) AS installs,
           sum(d7_active::INTEGER)::BIGINT AS retained,
           sum(predicted_value::VARCHAR::DECIMAL(30, 9))::DOUBLE AS worth
    FROM ${billed_installs}
    GROUP BY ALL
)
SELECT coalesce(b.date, a.date) AS date,
       coalesce(b.network, a.network) AS network,
       coalesce(campaign_name, billed_campaign) AS campaign_name,
       coalesce(adset_name, billed_adset) AS adset_name,
       coalesce(country_code, billed_country) AS country_code,
       money, coalesce(installs, 0) AS installs, retained, worth, fetched_at
FROM billed b
FULL JOIN attributed a
  ON b.date = a.date AND b.network = a.network
 AND campaign_name IS NOT DISTINCT FROM billed_campaign
 AND adset_name IS NOT DISTINCT FROM billed_adset
 AND country_code IS NOT DISTINCT FROM billed_country
