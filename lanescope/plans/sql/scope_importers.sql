-- uses: clean_trade_flows, members
SELECT * FROM clean_trade_flows WHERE t = 2024 AND importer_iso3 IN (SELECT iso3 FROM members)
