-- uses: sum_exposure
SELECT importer_iso3,
       sum(value_usd)::BIGINT AS total_value_usd,
       sum(weight_metric_tons)::DECIMAL(28, 3) AS total_weight_metric_tons
FROM sum_exposure
GROUP BY ALL
