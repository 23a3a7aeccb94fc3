-- uses: all_listings, mapped_codes, screened_flows
WITH scenarios AS (SELECT unnest(['child_labor', 'forced_labor', 'forced_child_labor', 'default', 'any']) AS scenario),
scenario_rules AS (
    SELECT scenario, origin_iso3, hs_code
    FROM all_listings JOIN mapped_codes USING (good_norm), scenarios
    WHERE edition_year IS NULL
      AND (child_labor = 'X' AND scenario IN ('child_labor', 'any')
           OR forced_labor = 'X' AND scenario IN ('forced_labor', 'default', 'any')
           OR forced_child_labor = 'X' AND scenario IN ('forced_child_labor', 'default', 'any'))
)
SELECT scenario, importer_iso3, count(*) AS flow_count,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM screened_flows, scenarios s
WHERE t = 2024 AND to_member AND EXISTS (
    SELECT 1 FROM scenario_rules r
    WHERE r.scenario = s.scenario AND origin_iso3 = exporter_iso3 AND starts_with(k, hs_code)
)
GROUP BY ALL
