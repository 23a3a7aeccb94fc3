-- uses: screened_flows, importer_totals
WITH once AS (
    SELECT importer_iso3,
           coalesce(sum(value_usd), 0)::BIGINT AS import_value_usd,
           count(*) FILTER (at_risk) AS at_risk_flows,
           coalesce(sum(value_usd) FILTER (at_risk), 0)::BIGINT AS at_risk_value_usd,
           coalesce(sum(weight_metric_tons) FILTER (at_risk), 0)::DECIMAL(28, 3) AS at_risk_weight_metric_tons
    FROM screened_flows
    WHERE t = 2024 AND to_member
    GROUP BY ALL
)
SELECT once.*,
       coalesce(total_value_usd, 0) AS per_rule_value_usd,
       CASE WHEN import_value_usd > 0 THEN at_risk_value_usd / import_value_usd END AS at_risk_share
FROM once LEFT JOIN importer_totals USING (importer_iso3)
