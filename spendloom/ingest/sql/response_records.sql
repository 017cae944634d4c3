-- Each entry with each of its innermost records. A campaign without any has one null record.
WITH entries AS (
    SELECT response_id, network, account_key, ds, fetched_at, unnest(entries) AS entry
    FROM ${response_lists}
), lists AS (
    SELECT *,
           CASE network WHEN 'iron_source' THEN json_extract(entry, '$.data[*]')
                        WHEN 'digital_turbine' THEN json_extract(entry, '$.countries[*]')
                        ELSE [entry] END AS records
    FROM entries
)
SELECT * EXCLUDE (records), unnest(if(len(records) > 0, records, [NULL])) AS record
FROM lists
