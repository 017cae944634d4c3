WITH days AS ${market_days}
SELECT d.edition, d.market_id, d.date AS install_day, d.installs, later.lasting AS mhu_installs,
       later.lasting / nullif(d.installs, 0) AS mhu_rate
FROM days d
LEFT JOIN days later
  ON later.edition = d.edition AND later.market_id = d.market_id AND later.date = d.date + 27
