SELECT date, network, account_key, campaign_id, campaign_name, adset_name, country_code,
       spend, impressions, clicks, installs, conversions
FROM ${standing_rows}
