-- The small margin keeps a price of exactly ten times or a tenth of the median from passing by floating-point error.
-- uses: priced_flows
SELECT t, exporter_iso3, importer_iso3, k, value_usd, weight_metric_tons, unit_value,
       median(unit_value) OVER (PARTITION BY t, k) AS median_unit_value
FROM priced_flows
QUALIFY greatest(unit_value / median_unit_value, median_unit_value / unit_value) > 10 + 1e-12
