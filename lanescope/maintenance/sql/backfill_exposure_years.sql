-- uses: matches
SELECT t, importer_iso3, exporter_iso3, good, hs_code,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM matches
WHERE to_member
GROUP BY ALL
