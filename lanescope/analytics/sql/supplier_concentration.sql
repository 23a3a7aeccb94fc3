-- uses: lanes
SELECT importer_iso3, k, sum(value_usd)::BIGINT AS import_value_usd, count(*) AS supplier_count,
       sum(share * share) AS concentration,
       sum(share) FILTER (at_risk) AS at_risk_share,
       first(exporter_iso3 ORDER BY value_usd DESC, exporter_iso3) AS top_supplier_iso3
FROM (SELECT *, value_usd / sum(value_usd) OVER (PARTITION BY importer_iso3, k) AS share FROM lanes WHERE to_member)
GROUP BY ALL
HAVING bool_or(at_risk)
