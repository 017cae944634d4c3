WITH sums AS (
    SELECT CASE grouping(campaign_id, adset_id, ad_id)
               WHEN 0 THEN 'ad' WHEN 1 THEN 'adset' WHEN 3 THEN 'campaign' ELSE 'account'
           END AS level,
           account_key, campaign_id, adset_id, ad_id,
           coalesce(sum(spend), 0) AS spend,
           coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(clicks), 0)::BIGINT AS clicks
    FROM ${load_facebook}
    GROUP BY account_key, ROLLUP (campaign_id, adset_id, ad_id)
)
SELECT *, clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       1000 * spend / nullif(impressions, 0) AS cpm
FROM sums
