-- Funnel rows with exact money and their text measures as numbers; junk is null.
WITH numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(installs, pattern) AND isfinite(TRY_CAST(installs AS DOUBLE))
                THEN TRY_CAST(installs AS DOUBLE) END AS n_installs,
           CASE WHEN regexp_full_match(d7_retained, pattern)
                 AND isfinite(TRY_CAST(d7_retained AS DOUBLE))
                THEN TRY_CAST(d7_retained AS DOUBLE) END AS n_retained,
           CASE WHEN regexp_full_match(total_predicted_value, pattern)
                 AND isfinite(TRY_CAST(total_predicted_value AS DOUBLE))
                THEN TRY_CAST(total_predicted_value AS DOUBLE) END AS n_value
    FROM (SELECT *, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS pattern FROM funnel)
)
SELECT * EXCLUDE (pattern),
       CAST(spend AS DECIMAL(30, 6)) AS money,
       CAST(if(n_value IS NULL, NULL, total_predicted_value) AS DECIMAL(38, 15)) AS worth,
       CAST(installs IS NOT NULL AND n_installs IS NULL AS INTEGER)
           + CAST(d7_retained IS NOT NULL AND n_retained IS NULL AS INTEGER)
           + CAST(total_predicted_value IS NOT NULL AND n_value IS NULL AS INTEGER) AS junk_cells,
       junk_cells = 0
           AND (installs IS NULL OR regexp_full_match(installs, ' *[+-]?\d+ *')
                AND TRY_CAST(installs AS BIGINT) IS NOT NULL)
           AND (d7_retained IS NULL OR regexp_full_match(d7_retained, ' *[+-]?\d+ *')
                AND TRY_CAST(d7_retained AS BIGINT) IS NOT NULL) AS strict_ok
FROM numbers
