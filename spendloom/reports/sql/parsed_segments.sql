-- Audience rows with a date, finite amounts, and the parts that medium and heavy users contribute.
SELECT *, dt::DATE AS date,
       coalesce(fq28_segment IN ('Medium', 'Heavy'), false) AS engaged,
       if(engaged, four_wau, 0) AS engaged_28,
       if(engaged, dau, 0) AS engaged_dau,
       if(engaged AND days_since_install = 'exactly_27d', four_wau, 0) AS lasting,
       if(isfinite(standard_ad_revenue), standard_ad_revenue, NULL) AS earned,
       if(isfinite(time_spent_minutes), time_spent_minutes, NULL) AS minutes_used
FROM kpi_segments
