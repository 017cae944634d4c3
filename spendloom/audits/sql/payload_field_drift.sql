WITH fields AS (
    SELECT network, ds, record, unnest(json_keys(record)) AS field_name
    FROM ${response_records}
    WHERE response_id IN (SELECT response_id FROM ${response_verdicts} WHERE verdict = 'ok')
)
SELECT network, field_name, count(*) AS record_count,
       count(*) FILTER (json_type(record, '$."' || field_name || '"') = 'NULL') AS null_count,
       min(ds) AS first_ds, max(ds) AS last_ds,
       list_contains(CASE network
           WHEN 'facebook' THEN [
               'account_name', 'account_id', 'campaign_name', 'campaign_id', 'adset_name',
               'adset_id', 'ad_name', 'ad_id', 'frequency', 'impressions', 'clicks', 'reach',
               'spend', 'date_start', 'date_stop']
           WHEN 'iron_source' THEN ['country_code', 'expense', 'conversions', 'clicks', 'installs']
           WHEN 'digital_turbine' THEN [
               'countryCode', 'spend', 'installCount', 'preloadCount', 'clickCount', 'cpi', 'ctr']
           ELSE ['cost', 'conversions']
       END, field_name) AS is_declared
FROM fields
GROUP BY network, field_name
