-- Exact spend and installs per campaign and date.
SELECT network, campaign_name, date, sum(money) AS money, sum(n_installs) AS n_installs
FROM ${adset_days}
GROUP BY network, campaign_name, date
