SELECT account_key, date, network,
       record ->> 'account_name' AS account_name, record ->> 'account_id' AS account_id,
       campaign_name, campaign_id, adset_name, record ->> 'adset_id' AS adset_id,
       record ->> 'ad_name' AS ad_name, record ->> 'ad_id' AS ad_id,
       (record ->> 'frequency')::DOUBLE AS frequency, impressions, clicks,
       (record ->> 'reach')::BIGINT AS reach, spend
FROM ${standing_rows}
WHERE network = 'facebook'
