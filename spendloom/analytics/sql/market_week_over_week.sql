WITH days AS ${market_days}
SELECT d.edition, d.market_id, d.date, d.dau, earlier.dau AS dau_week_ago,
       (d.dau - earlier.dau) / nullif(earlier.dau, 0) AS growth
FROM days d
LEFT JOIN days earlier
  ON earlier.edition = d.edition AND earlier.market_id = d.market_id AND earlier.date = d.date - 7
