SELECT network, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (verdict <> 'ok') AS failures,
       count(*) FILTER (verdict = 'unreadable') AS unreadable,
       failures / responses AS failure_rate
FROM ${response_verdicts}
GROUP BY network, hour_start
