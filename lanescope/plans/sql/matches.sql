-- Every clean flow of any year once per rule that it matches.
-- uses: clean_trade_flows, members, risk_rules
SELECT *, importer_iso3 IN (SELECT iso3 FROM members) AS to_member
FROM clean_trade_flows JOIN risk_rules ON origin_iso3 = exporter_iso3 AND starts_with(k, hs_code)
