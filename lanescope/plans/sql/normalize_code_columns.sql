SELECT *, coalesce(left(regexp_replace(k, '[^0-9]', '', 'g'), 6), '') AS code_key FROM trade_flows
