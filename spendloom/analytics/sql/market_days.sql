-- Audience sums per edition, market and day.
SELECT edition, market_id, date, sum(dau)::BIGINT AS dau, sum(installs)::BIGINT AS installs,
       sum(lasting)::BIGINT AS lasting
FROM ${parsed_segments}
WHERE edition IS NOT NULL
GROUP BY edition, market_id, date
