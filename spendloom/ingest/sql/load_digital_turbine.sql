SELECT account_key, date, network, campaign_name, campaign_id, spend, installs AS install_count,
       (record ->> 'preloadCount')::BIGINT AS preload_count, clicks AS click_count, country_code,
       (record ->> 'cpi')::DOUBLE AS cpi, (record ->> 'ctr')::DOUBLE AS ctr
FROM ${standing_rows}
WHERE network = 'digital_turbine'
