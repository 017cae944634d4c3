SELECT network, account_key, ds,
       if(count(response_id) = 0, 'no_response', 'rejected') AS reason,
       count(response_id) AS responses,
       max(fetched_at) AS last_fetched_at
FROM ${expected_account_days}
LEFT JOIN ${response_verdicts} USING (network, account_key, ds)
GROUP BY network, account_key, ds
HAVING count(*) FILTER (verdict = 'ok') = 0
