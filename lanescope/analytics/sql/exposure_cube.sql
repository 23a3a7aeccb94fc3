-- uses: good_claims
SELECT t, importer_iso3, exporter_iso3, good, count(*) AS flow_count,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM (SELECT * FROM good_claims UNION SELECT * REPLACE (NULL AS good) FROM good_claims)
GROUP BY t, good, CUBE (importer_iso3, exporter_iso3)
