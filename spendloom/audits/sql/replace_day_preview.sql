WITH fresh AS (
    SELECT account_key, date, count(*) AS n, sum(spend::DECIMAL(30, 6)) AS money
    FROM ${load_ironsource}
    GROUP BY ALL
), stored AS (
    SELECT account_key, date, count(*) AS n, sum(spend::DECIMAL(30, 6)) AS money
    FROM ironsource_stored
    GROUP BY ALL
)
SELECT account_key, date, coalesce(stored.n, 0) AS rows_before, fresh.n AS rows_after,
       coalesce(stored.money, 0)::DOUBLE AS spend_before,
       coalesce(fresh.money, 0)::DOUBLE AS spend_after
FROM fresh LEFT JOIN stored USING (account_key, date)
