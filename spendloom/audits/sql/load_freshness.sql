WITH good AS (
    SELECT network, account_key, date AS ds, fetched_at, response_id,
           fetched_at <= (date + 1) + TIME '12:30:00' AS in_time, coalesce(sum(money), 0) AS money
    FROM ${good_rows}
    GROUP BY ALL
), accounts AS (
    SELECT network, ds,
           last(money ORDER BY fetched_at, response_id) FILTER (in_time) AS at_report,
           last(money ORDER BY fetched_at, response_id) AS in_the_end
    FROM (SELECT DISTINCT network, account_key, ds FROM report_responses)
    LEFT JOIN good USING (network, account_key, ds)
    GROUP BY network, account_key, ds
)
SELECT network, ds,
       count(at_report) AS on_time,
       count(in_the_end) FILTER (at_report IS NULL) AS late,
       count(*) FILTER (in_the_end IS NULL) AS never_loaded,
       coalesce(sum(at_report), 0)::DOUBLE AS spend_at_report,
       coalesce(sum(in_the_end), 0)::DOUBLE AS spend_final
FROM accounts
GROUP BY network, ds
