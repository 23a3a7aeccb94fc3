-- uses: bloc_exposure
SELECT importer_iso3 AS bloc, good,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM bloc_exposure
GROUP BY ALL
