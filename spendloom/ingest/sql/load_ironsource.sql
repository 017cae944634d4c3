SELECT account_key, date, network, campaign_name, campaign_id,
       spend, conversions, clicks, installs, country_code
FROM ${standing_rows}
WHERE network = 'iron_source'
