SELECT date,
       array_to_string(
           [CASE WHEN x IS NULL THEN '\N'
                 WHEN regexp_matches(x, '[\t"\r\n]') THEN '"' || replace(x, '"', '""') || '"'
                 ELSE x END
            FOR x IN [date::VARCHAR, network, campaign_name, campaign_id, spend::VARCHAR,
                      conversions::VARCHAR, clicks::VARCHAR, installs::VARCHAR, country_code]],
           chr(9)
       ) AS line
FROM ironsource_stored
