SELECT granularity, period AS date, avg(COLUMNS(['dau', 'mhu', 'dau_28', 'mhdau'])),
       sum(revenue)::BIGINT AS revenue, NULL::DOUBLE AS arpdau, NULL::DOUBLE AS arpmhdau,
       sum(COLUMNS(['time_spent_min', 'sessions', 'installs']))::BIGINT,
       NULL::BIGINT AS mhu_installs
FROM ${edition_periods} p
WHERE edition = 'en_US' AND p.date BETWEEN DATE '2024-01-24' AND DATE '2024-02-07'
GROUP BY granularity, period
