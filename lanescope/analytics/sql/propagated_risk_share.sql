-- uses: network_lanes, network_countries
WITH RECURSIVE links AS (
    SELECT k, exporter_iso3, importer_iso3, value_usd FROM network_lanes
    UNION ALL SELECT k, country_iso3, country_iso3, 0 FROM network_countries
),
shares AS (
    SELECT 0 AS step, k, country_iso3, listed, listed::DOUBLE AS risk_share FROM network_countries
    UNION ALL
    SELECT s.step + 1, c.k, c.country_iso3, c.listed,
           CASE WHEN c.listed THEN 1 ELSE sum(l.value_usd * s.risk_share) / c.throughput END
    FROM shares s
    JOIN links l ON l.k = s.k AND l.exporter_iso3 = s.country_iso3
    JOIN network_countries c ON c.k = l.k AND c.country_iso3 = l.importer_iso3
    WHERE s.step < 10
    GROUP BY s.step, c.k, c.country_iso3, c.listed, c.throughput
)
SELECT * EXCLUDE step FROM shares WHERE step = 10
