-- uses: lanes
WITH profiles AS (
    SELECT *, value_usd / sqrt(sum(pow(value_usd, 2)) OVER (PARTITION BY importer_iso3)) AS direction
    FROM lanes
    WHERE to_member AND at_risk
)
SELECT a.importer_iso3 AS importer_a, b.importer_iso3 AS importer_b, count(*) AS shared_sources,
       sum(a.direction * b.direction) AS similarity
FROM profiles a JOIN profiles b USING (exporter_iso3, k)
WHERE a.importer_iso3 < b.importer_iso3
GROUP BY ALL
