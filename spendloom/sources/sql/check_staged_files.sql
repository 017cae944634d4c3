SELECT file_id, account_key, ds, staged_at,
       CASE WHEN count(line_no) = 0 THEN 'empty'
            WHEN count(*) FILTER (NOT is_valid) > 0 THEN 'bad_line'
            WHEN count(*) FILTER (date <> ds) > 0 THEN 'wrong_day' END AS reason
FROM ironsource_staged LEFT JOIN ${scan_staged_tsv} USING (file_id)
GROUP BY file_id, account_key, ds, staged_at
