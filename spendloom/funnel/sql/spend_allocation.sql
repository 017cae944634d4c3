WITH built AS ${built_rows}
SELECT i.date, i.network, i.campaign_name, i.adset_name, i.country_code,
       sum(b.money::DOUBLE / b.installs) AS spend, count(*) AS installs,
       sum(d7_active::INTEGER)::BIGINT AS d7_retained,
       sum(predicted_value) AS total_predicted_value
FROM ${billed_installs} i
JOIN built b
  ON b.date = i.date AND b.network = i.network
 AND b.campaign_name IS NOT DISTINCT FROM billed_campaign
 AND b.adset_name IS NOT DISTINCT FROM billed_adset
 AND b.country_code IS NOT DISTINCT FROM billed_country
GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT date, network, campaign_name, adset_name, country_code, money::DOUBLE, installs, retained,
       worth
FROM built
WHERE installs = 0
