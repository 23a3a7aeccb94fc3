-- uses: screened_flows
SELECT code_level, left(k, code_level) AS code,
       coalesce(sum(value_usd), 0)::BIGINT AS import_value_usd,
       coalesce(sum(value_usd) FILTER (at_risk), 0)::BIGINT AS at_risk_value_usd,
       count(DISTINCT exporter_iso3) FILTER (at_risk) AS at_risk_origins,
       CASE WHEN import_value_usd > 0 THEN at_risk_value_usd / import_value_usd END AS at_risk_share
FROM screened_flows, (VALUES (2), (4), (6)) AS levels(code_level)
WHERE t = 2024 AND to_member
GROUP BY code_level, code
