-- Each date's networks and its total, in report order, with exact sums.
WITH parsed AS ${parsed_funnel}, lines AS (
    SELECT date, false AS is_total, network, sum(money) AS money, sum(n_installs) AS n_installs
    FROM parsed
    WHERE network IS NOT NULL
    GROUP BY date, network
    UNION ALL
    SELECT date, true, 'Total', sum(money) FILTER (network IS NOT NULL),
           sum(n_installs) FILTER (network IS NOT NULL)
    FROM parsed
    GROUP BY date
)
SELECT date AS report_day,
       row_number() OVER (PARTITION BY date ORDER BY is_total, coalesce(money, 0) DESC, network)
           ::INTEGER AS position,
       network, coalesce(money, 0) AS money, coalesce(n_installs, 0) AS n_installs
FROM lines
