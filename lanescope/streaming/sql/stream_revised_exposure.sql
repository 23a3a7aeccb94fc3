-- uses: revised_exposure, membership
SELECT bloc, good,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM revised_exposure JOIN membership ON iso3 = importer_iso3
GROUP BY ALL
