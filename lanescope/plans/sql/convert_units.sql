SELECT t, i, j, k, (v::DECIMAL(28, 3) * 1000)::BIGINT AS value_usd, q AS weight_metric_tons FROM trade_flows
