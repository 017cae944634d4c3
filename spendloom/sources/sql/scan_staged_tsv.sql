WITH files AS (
    SELECT file_id, regexp_extract_all(content, '[^\n]*\n|[^\n]+') AS lines FROM ironsource_staged
), lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, rtrim(unnest(lines), chr(10)) AS line
    FROM files
), fields AS (
    SELECT file_id, line_no,
           [nullif(
                nullif(if(regexp_full_match(x, '".*"'), replace(x[2:-2], '""', '"'), x), '\N'), ''
            )
            FOR x IN regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)] AS f
    FROM lines
), checked AS (
    SELECT file_id, line_no,
           coalesce(
               len(f) = 9
               AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND TRY_CAST(f[1] AS DATE) IS NOT NULL
               AND regexp_full_match(coalesce(f[5], '0'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND len([x FOR x IN f[6:8] IF NOT regexp_full_match(x, '[+-]?\d+')]) = 0,
               false
           ) AS is_valid,
           CASE WHEN is_valid THEN f END AS v
    FROM fields
)
SELECT file_id, line_no::INTEGER AS line_no, is_valid, v[1]::DATE AS date, v[2] AS network,
       v[3] AS campaign_name, v[4] AS campaign_id, v[5]::DOUBLE AS spend,
       v[6]::BIGINT AS conversions, v[7]::BIGINT AS clicks, v[8]::BIGINT AS installs,
       v[9] AS country_code
FROM checked
