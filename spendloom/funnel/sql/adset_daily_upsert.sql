SELECT date, network, campaign_name, adset_name, row_count, money::DOUBLE AS spend,
       n_installs AS installs, n_retained AS d7_retained, worth::DOUBLE AS total_predicted_value,
       CASE WHEN last_loaded_at <= TIMESTAMP '2024-01-15 12:30:00' THEN 1
            WHEN last_loaded_at <= TIMESTAMP '2024-02-08 12:30:00' THEN 2
            ELSE 3 END AS last_run
FROM ${adset_days}
