SELECT * FROM trade_flows WHERE t = 2024
