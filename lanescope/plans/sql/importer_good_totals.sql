-- uses: sum_exposure
SELECT importer_iso3, good,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM sum_exposure
GROUP BY ALL
