WITH spellings AS (
    SELECT network, campaign_name, sum(money)::DOUBLE AS spend FROM ${adset_days} GROUP BY ALL
)
SELECT *, first(network) OVER alike AS usual_network,
       first(campaign_name) OVER alike AS usual_campaign_name,
       first(spend) OVER alike AS usual_spend
FROM spellings
WINDOW alike AS (
    PARTITION BY lower(trim(nfc_normalize(network), ' ')),
                 lower(trim(nfc_normalize(campaign_name), ' '))
    ORDER BY spend DESC, network DESC, campaign_name DESC
)
QUALIFY row_number() OVER alike > 1
