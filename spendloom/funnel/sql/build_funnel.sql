SELECT date, network, campaign_name, adset_name, money::DOUBLE AS spend,
       installs::VARCHAR AS installs, retained::VARCHAR AS d7_retained,
       worth::VARCHAR AS total_predicted_value, country_code,
       coalesce(fetched_at, date + INTERVAL 1 DAY) AS loaded_at
FROM ${built_rows}
