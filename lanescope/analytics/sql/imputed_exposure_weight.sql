-- uses: screened_flows, priced_flows
WITH own AS (SELECT exporter_iso3, k, median(unit_value) AS price FROM priced_flows WHERE t = 2024 GROUP BY ALL),
world AS (SELECT k, median(unit_value) AS price FROM priced_flows WHERE t = 2024 GROUP BY ALL),
estimated AS (
    SELECT importer_iso3, weight_metric_tons, weight_metric_tons IS NULL AND value_usd > 0 AS is_gap,
           value_usd / coalesce(own.price, world.price) AS estimate
    FROM screened_flows LEFT JOIN own USING (exporter_iso3, k) LEFT JOIN world USING (k)
    WHERE t = 2024 AND to_member AND at_risk
)
SELECT importer_iso3,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS reported_weight_metric_tons,
       coalesce(sum(estimate) FILTER (is_gap), 0) AS imputed_weight_metric_tons,
       count(*) FILTER (is_gap AND estimate IS NOT NULL) AS filled_flows,
       count(*) FILTER (is_gap AND estimate IS NULL) AS unfilled_flows
FROM estimated
GROUP BY ALL
