-- The typed rows of every good response, superseded ones too, with all networks' columns.
WITH typed AS (
    SELECT response_id, fetched_at, account_key, ds AS date, network,
           CASE network WHEN 'digital_turbine' THEN entry ->> 'campaignName'
                        WHEN 'pinsight' THEN NULL
                        ELSE entry ->> 'campaign_name' END AS campaign_name,
           CASE network WHEN 'digital_turbine' THEN entry ->> 'campaignId'
                        WHEN 'pinsight' THEN NULL
                        ELSE entry ->> 'campaign_id' END AS campaign_id,
           CASE network WHEN 'facebook' THEN record ->> 'adset_name' END AS adset_name,
           CASE network WHEN 'iron_source' THEN record ->> 'country_code'
                        WHEN 'digital_turbine' THEN record ->> 'countryCode' END AS country_code,
           CASE network WHEN 'iron_source' THEN (record ->> 'expense')::DOUBLE / 100
                        WHEN 'pinsight'
                            THEN regexp_replace(record ->> 'cost', '[$,]', '', 'g')::DOUBLE
                        ELSE (record ->> 'spend')::DOUBLE END AS spend,
           CASE network WHEN 'facebook' THEN record ->> 'impressions' END::BIGINT AS impressions,
           CASE network WHEN 'digital_turbine' THEN record ->> 'clickCount'
                        WHEN 'pinsight' THEN NULL
                        ELSE record ->> 'clicks' END::BIGINT AS clicks,
           CASE network WHEN 'iron_source' THEN record ->> 'installs'
                        WHEN 'digital_turbine' THEN record ->> 'installCount'
           END::BIGINT AS installs,
           CASE WHEN network IN ('iron_source', 'pinsight')
                THEN replace(record ->> 'conversions', ',', '') END::BIGINT AS conversions,
           record
    FROM ${response_records}
    WHERE response_id IN (SELECT response_id FROM ${response_verdicts} WHERE verdict = 'ok')
)
SELECT *, spend::DECIMAL(30, 6) AS money FROM typed
