WITH RECURSIVE named AS MATERIALIZED (
    SELECT network, campaign_id, campaign_name, coalesce(sum(money), 0) AS money
    FROM ${standing_rows}
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
), reachable AS (
    SELECT network, campaign_id, campaign_id AS relative_id FROM named
    UNION
    SELECT r.network, r.campaign_id, other.campaign_id
    FROM reachable r
    JOIN named own ON own.network = r.network AND own.campaign_id = r.relative_id
    JOIN named other ON other.network = r.network AND other.campaign_name = own.campaign_name
    WHERE own.campaign_name <> ''
), members AS (
    SELECT network, campaign_id, min(relative_id) AS family_id FROM reachable GROUP BY ALL
)
SELECT network, campaign_id, family_id, count(*) OVER kin AS family_size,
       (sum(sum(money)) OVER kin)::DOUBLE AS family_spend
FROM members JOIN named USING (network, campaign_id)
GROUP BY network, campaign_id, family_id
WINDOW kin AS (PARTITION BY network, family_id)
