-- Sums per date and ad set over the rows that name a network and a campaign.
SELECT date, network, campaign_name, coalesce(adset_name, '-') AS adset_name,
       count(*) AS row_count,
       count(n_installs) AS counted_rows,
       coalesce(sum(money), 0) AS money,
       coalesce(sum(n_installs), 0) AS n_installs,
       coalesce(sum(n_retained), 0) AS n_retained,
       coalesce(sum(worth), 0) AS worth,
       max(loaded_at) AS last_loaded_at
FROM ${parsed_funnel}
WHERE network IS NOT NULL AND campaign_name IS NOT NULL
GROUP BY 1, 2, 3, 4
