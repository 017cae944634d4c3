SELECT report_day, ranking, position, l.network, l.campaign_name, l.adset_name, roas,
       least(greatest(DATE '2024-01-30' - report_day + 6, 0), 9) AS days_covered,
       sum(coalesce(n_installs, 0)) FILTER (date IS NOT NULL) AS installs_after,
       (4.17 * coalesce(sum(worth), 0)::DOUBLE - coalesce(sum(money), 0)::DOUBLE)
           / nullif(installs_after, 0) AS roas_after
FROM ${campaign_ranking_history} l
LEFT JOIN (SELECT * FROM ${parsed_funnel} WHERE date <= DATE '2024-01-30') f
  ON f.network = l.network AND f.campaign_name = l.campaign_name
 AND coalesce(f.adset_name, '-') = l.adset_name
 AND f.date BETWEEN report_day - 5 AND report_day + 3
GROUP BY report_day, ranking, position, l.network, l.campaign_name, l.adset_name, roas
