SELECT response_id, network, ds, account_key,
       CASE WHEN json_type(envelope, if(network = 'digital_turbine', '$[0].campaigns', '$'))
                 = 'ARRAY'
            THEN len(entries) END AS record_count
FROM ${response_lists}
