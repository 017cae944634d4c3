WITH observed AS (
    SELECT *, min(date) OVER (PARTITION BY account_key) AS observed_from FROM ${load_facebook}
), shown AS (
    SELECT *, min(date) OVER (PARTITION BY account_key, campaign_id, ad_id) AS first_day
    FROM observed
    WHERE ad_id IS NOT NULL AND impressions > 0
), ages AS (
    SELECT account_key, campaign_id,
           if(first_day >= observed_from + 7, (date - first_day) // 7, NULL) AS age_weeks,
           sum(s.impressions)::BIGINT AS impressions,
           coalesce(sum(s.clicks), 0)::BIGINT AS clicks,
           coalesce(sum(s.clicks), 0) / sum(s.impressions) AS ctr
    FROM shown s
    GROUP BY account_key, campaign_id, age_weeks
)
SELECT *,
       if(age_weeks IS NULL, NULL, ctr) / nullif(max(ctr) FILTER (age_weeks = 0) OVER campaign, 0)
           AS ctr_kept
FROM ages
WINDOW campaign AS (PARTITION BY account_key, campaign_id)
