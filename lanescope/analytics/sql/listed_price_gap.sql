-- uses: priced_flows
WITH listed AS (
    SELECT exporter_iso3, k, sum(value_usd) / sum(weight_metric_tons)::DOUBLE AS unit_value
    FROM priced_flows
    WHERE t = 2024 AND at_risk
    GROUP BY ALL
),
unlisted AS (
    SELECT k, sum(value_usd) / sum(weight_metric_tons)::DOUBLE AS price, count(DISTINCT exporter_iso3) AS exporters
    FROM priced_flows
    WHERE t = 2024 AND NOT at_risk
    GROUP BY ALL
)
SELECT listed.*, price AS unlisted_unit_value, coalesce(exporters, 0) AS unlisted_exporters,
       unit_value / price AS price_ratio
FROM listed LEFT JOIN unlisted USING (k)
