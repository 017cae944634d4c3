SELECT date, network, campaign_name, adset_name, country_code, spend
FROM other_network_spend
WHERE network = 'adwords'
