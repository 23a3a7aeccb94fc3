-- The members' exposure in 2024 after all revisions.
-- uses: merge_flow_revisions, risk_rules, members
SELECT m.country_iso3 AS importer_iso3, e.country_iso3 AS exporter_iso3, good, hs_code,
       (coalesce(sum(v), 0) * 1000)::BIGINT AS value_usd,
       coalesce(sum(q), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM merge_flow_revisions JOIN countries e ON e.country_code = i JOIN countries m ON m.country_code = j
JOIN risk_rules ON origin_iso3 = e.country_iso3 AND starts_with(k, hs_code)
WHERE t = 2024 AND m.country_iso3 IN (SELECT iso3 FROM members)
GROUP BY ALL
