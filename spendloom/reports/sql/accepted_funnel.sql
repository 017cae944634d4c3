-- The funnel rows that pass strict parsing.
SELECT date, network, money, worth,
       installs::BIGINT AS n_installs, d7_retained::BIGINT AS n_retained
FROM ${parsed_funnel}
WHERE strict_ok
