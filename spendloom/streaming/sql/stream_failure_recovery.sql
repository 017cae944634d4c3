WITH verdicts AS ${response_verdicts}
SELECT failed.response_id, failed.network, failed.account_key, failed.ds,
       first(good.response_id ORDER BY good.fetched_at, good.response_id) AS recovery_id,
       min(epoch_us(good.fetched_at) - epoch_us(failed.fetched_at)) // 1000000 AS recovery_seconds
FROM verdicts failed
LEFT JOIN verdicts good
  ON good.network = failed.network AND good.account_key = failed.account_key
 AND good.ds = failed.ds AND good.verdict = 'ok' AND good.fetched_at >= failed.fetched_at
WHERE failed.verdict <> 'ok'
GROUP BY ALL
