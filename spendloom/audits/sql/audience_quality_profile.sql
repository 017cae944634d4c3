WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY dt, edition, fq28_segment, days_since_install, dau, four_wau,
                     standard_ad_revenue, time_spent_minutes, sessions, installs, market_id
    ) > 1 AS is_copy
    FROM kpi_segments
), usual AS (
    SELECT market_id, edition, min(min(dt)) OVER (PARTITION BY market_id)::DATE AS first_day
    FROM kpi_segments
    GROUP BY market_id, edition
    QUALIFY row_number() OVER (
        PARTITION BY market_id ORDER BY count(*) DESC, edition DESC NULLS LAST
    ) = 1
), due AS (
    SELECT market_id, edition,
           strftime(unnest(generate_series(
               first_day, (SELECT max(dt)::DATE FROM kpi_segments), INTERVAL 1 DAY
           )), '%Y-%m-%d') AS dt
    FROM usual
), absent AS (
    SELECT dt, edition FROM due ANTI JOIN kpi_segments USING (market_id, dt)
)
SELECT dt::DATE AS date, edition,
       count(DISTINCT market_id) AS markets,
       count(*) - count(market_id) AS missing_markets,
       count(market_id) AS row_count,
       count(*) FILTER (is_copy) AS repeated_rows,
       coalesce(sum(dau) FILTER (is_copy), 0)::BIGINT AS repeated_dau,
       coalesce(sum(dau) FILTER (
           fq28_segment IS NULL OR fq28_segment NOT IN ('Light', 'Medium', 'Heavy')
       ), 0)::BIGINT AS unlabelled_dau,
       count(market_id) FILTER (dau IS NULL OR four_wau IS NULL) AS null_counts,
       count(*) FILTER (dau > four_wau) AS impossible_rows
FROM (FROM numbered UNION ALL BY NAME FROM absent)
GROUP BY dt, edition
