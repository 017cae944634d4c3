SELECT network, account_key, date, response_id, count(*) AS row_count,
       coalesce(sum(money), 0)::DOUBLE AS spend
FROM ${standing_rows}
GROUP BY network, account_key, date, response_id
