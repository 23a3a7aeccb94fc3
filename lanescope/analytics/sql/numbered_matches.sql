-- The matches into members, with a number that tells repeated flows apart.
-- uses: clean_trade_flows, members, risk_rules
SELECT *
FROM (
    SELECT *, row_number() OVER (ORDER BY t, i, j, k, value_usd, weight_metric_tons) AS flow_no
    FROM clean_trade_flows
    WHERE importer_iso3 IN (SELECT iso3 FROM members)
)
JOIN risk_rules ON origin_iso3 = exporter_iso3 AND starts_with(k, hs_code)
