-- The clean flows with a positive value and weight, and their price per ton.
-- uses: screened_flows
SELECT *, value_usd / weight_metric_tons::DOUBLE AS unit_value
FROM screened_flows
WHERE value_usd > 0 AND weight_metric_tons > 0
