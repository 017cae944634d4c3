SELECT response_id, network, account_key, ds, verdict FROM ${response_verdicts}
