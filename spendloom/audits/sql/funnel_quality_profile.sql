SELECT date, network, count(*) AS row_count,
       count(*) - count(DISTINCT (campaign_name, adset_name, spend, installs, d7_retained,
                                  total_predicted_value, country_code, loaded_at)) AS repeated_rows,
       count(*) FILTER (campaign_name IS NULL) AS null_campaigns,
       count(*) FILTER (spend IS NULL) AS null_spend,
       count(*) FILTER (spend < 0) AS negative_spend,
       count(*) FILTER (junk_cells > 0) AS junk_rows,
       count(*) FILTER (n_retained > n_installs) AS over_retained
FROM ${parsed_funnel}
GROUP BY date, network
