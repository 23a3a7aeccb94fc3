-- uses: network_lanes
WITH RECURSIVE reached(k, country_iso3, hops, nearest_origin_iso3) USING KEY (k, country_iso3) AS (
    SELECT DISTINCT k, exporter_iso3, 0, exporter_iso3 FROM network_lanes WHERE at_risk
    UNION ALL
    SELECT l.k, l.importer_iso3, min(r.hops) + 1, min(r.nearest_origin_iso3)
    FROM reached r
    JOIN network_lanes l ON l.k = r.k AND l.exporter_iso3 = r.country_iso3
    ANTI JOIN recurring.reached seen ON seen.k = l.k AND seen.country_iso3 = l.importer_iso3
    GROUP BY l.k, l.importer_iso3
)
SELECT * FROM reached
