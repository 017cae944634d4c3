PIVOT (
    SELECT network, campaign_name, adset_name, strftime(date, 'spend_%Y_%m_%d') AS day,
           money::DOUBLE AS spend
    FROM ${adset_days}
    WHERE date BETWEEN DATE '2024-01-24' AND DATE '2024-02-07'
)
ON day IN (
    'spend_2024_01_24', 'spend_2024_01_25', 'spend_2024_01_26', 'spend_2024_01_27',
    'spend_2024_01_28', 'spend_2024_01_29', 'spend_2024_01_30', 'spend_2024_01_31',
    'spend_2024_02_01', 'spend_2024_02_02', 'spend_2024_02_03', 'spend_2024_02_04',
    'spend_2024_02_05', 'spend_2024_02_06', 'spend_2024_02_07'
)
USING first(spend)
GROUP BY network, campaign_name, adset_name
