-- uses: screened_flows, risk_rules
WITH summed AS (
    SELECT exporter_iso3, good, hs_code,
           coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
           coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
    FROM screened_flows JOIN risk_rules ON origin_iso3 = exporter_iso3
    WHERE t = 2024 AND to_member AND starts_with(coalesce(nullif(ltrim(k, '0'), ''), '0'), hs_code)
    GROUP BY ALL
)
SELECT unnest(['EU', 'EEA']) AS importer_iso3, * FROM summed
