SELECT * FROM trade_flows WHERE regexp_matches(k, '[0-9]')
