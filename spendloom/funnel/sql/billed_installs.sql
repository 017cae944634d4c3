-- Each paid install once, with the names under which its network bills it.
SELECT DISTINCT *,
       if(network = 'pinsight', NULL, campaign_name) AS billed_campaign,
       if(network IN ('pinsight', 'iron_source', 'digital_turbine'), NULL, adset_name)
           AS billed_adset,
       if(network IN ('pinsight', 'facebook'), NULL, country_code) AS billed_country
FROM attributed_installs
WHERE network IS NOT NULL
