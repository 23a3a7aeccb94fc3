-- uses: lanes
WITH needs AS (SELECT importer_iso3, k, sum(value_usd) AS usd FROM lanes WHERE to_member AND at_risk GROUP BY ALL),
offers AS (SELECT exporter_iso3, k, sum(value_usd) AS usd FROM lanes WHERE NOT at_risk GROUP BY ALL)
SELECT importer_iso3, k, exporter_iso3 AS supplier_iso3,
       (row_number() OVER (PARTITION BY importer_iso3, k ORDER BY offers.usd DESC, exporter_iso3))::INTEGER AS place,
       needs.usd::BIGINT AS at_risk_value_usd,
       offers.usd::BIGINT AS world_value_usd,
       coalesce(value_usd, 0) AS current_value_usd
FROM needs JOIN offers USING (k) LEFT JOIN lanes USING (exporter_iso3, importer_iso3, k)
WHERE exporter_iso3 <> importer_iso3
QUALIFY place <= 3
