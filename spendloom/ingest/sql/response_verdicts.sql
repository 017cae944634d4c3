-- Each distinct response with its verdict.
WITH measures AS (
    SELECT response_id, network, ds, entry, record,
           CASE network
               WHEN 'facebook' THEN json_extract_string(record, ['frequency', 'spend'])
               WHEN 'iron_source' THEN json_extract_string(record, ['expense'])
               WHEN 'digital_turbine' THEN json_extract_string(record, ['spend', 'cpi', 'ctr'])
               ELSE [regexp_replace(record ->> 'cost', '[$,]', '', 'g')]
           END AS decimals,
           CASE network
               WHEN 'facebook' THEN json_extract_string(record, ['impressions', 'clicks', 'reach'])
               WHEN 'iron_source'
                   THEN json_extract_string(record, ['conversions', 'clicks', 'installs'])
               WHEN 'digital_turbine'
                   THEN json_extract_string(record, ['installCount', 'preloadCount', 'clickCount'])
               ELSE [coalesce(replace(record ->> 'conversions', ',', ''), 'missing')]
           END AS integers
    FROM ${response_records}
), findings AS (
    SELECT response_id,
           bool_or(
               json_type(entry) <> 'OBJECT'
               OR json_type(record) <> 'OBJECT'
               OR len([x FOR x IN decimals
                       IF NOT regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')]) > 0
               OR len([x FOR x IN integers IF NOT regexp_full_match(x, '[+-]?\d+')]) > 0
           ) AS bad_value,
           bool_or(network = 'facebook' AND (record ->> 'date_start') IS DISTINCT FROM ds::VARCHAR)
               AS wrong_day
    FROM measures
    GROUP BY response_id
)
SELECT response_id, network, account_key, ds, fetched_at, body,
       CASE WHEN document IS NULL THEN 'unreadable'
            WHEN json_type(envelope) IS DISTINCT FROM 'ARRAY' THEN 'no_envelope'
            WHEN coalesce(len(entries), 0) = 0 THEN 'empty'
            WHEN bad_value THEN 'bad_value'
            WHEN wrong_day THEN 'wrong_day'
            ELSE 'ok' END AS verdict
FROM ${response_lists} LEFT JOIN findings USING (response_id)
