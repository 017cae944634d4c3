SELECT date, network, campaign_name, coalesce(adset_name, '-') AS adset_name, spend,
       n_installs AS installs, n_retained AS d7_retained, n_value AS total_predicted_value,
       country_code, loaded_at, junk_cells, strict_ok
FROM ${parsed_funnel}
