WITH fresh AS ${load_ironsource}
SELECT * FROM ironsource_stored ANTI JOIN fresh USING (account_key, date)
UNION ALL BY NAME
SELECT * FROM fresh
