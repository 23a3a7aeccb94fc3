-- The summed positive value of every lane in 2024.
-- uses: screened_flows
SELECT exporter_iso3, importer_iso3, k, to_member, at_risk, sum(value_usd)::BIGINT AS value_usd
FROM screened_flows
WHERE t = 2024 AND value_usd > 0
GROUP BY ALL
