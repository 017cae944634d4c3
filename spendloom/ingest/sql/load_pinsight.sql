SELECT account_key, date, network, spend AS cost, conversions
FROM ${standing_rows}
WHERE network = 'pinsight'
