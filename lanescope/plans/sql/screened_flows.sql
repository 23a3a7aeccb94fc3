-- Every clean flow once, with whether it goes into a member and whether it matches any rule.
-- uses: clean_trade_flows, members, risk_rules
SELECT *,
       importer_iso3 IN (SELECT iso3 FROM members) AS to_member,
       EXISTS (SELECT 1 FROM risk_rules WHERE origin_iso3 = exporter_iso3 AND starts_with(k, hs_code)) AS at_risk
FROM clean_trade_flows
