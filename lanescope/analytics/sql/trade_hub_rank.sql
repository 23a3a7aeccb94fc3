-- Every country has an empty link to itself, so that it keeps a row when nobody exports to it.
-- uses: network_lanes, network_countries
WITH RECURSIVE links AS MATERIALIZED (
    SELECT l.k, exporter_iso3 AS giver, importer_iso3 AS taker, value_usd / exports AS part
    FROM network_lanes l JOIN network_countries c ON c.k = l.k AND country_iso3 = exporter_iso3
    UNION ALL SELECT k, country_iso3, country_iso3, 0 FROM network_countries
),
scores AS (
    SELECT 0 AS step, k, country_iso3, network_size, exports = 0 AS is_dead_end, 1 / network_size AS hub_score
    FROM network_countries
    WHERE k IN (SELECT k FROM network_lanes WHERE at_risk)
    UNION ALL
    SELECT step + 1, s.k, taker, network_size, bool_or(is_dead_end),
           0.15 / network_size + 0.85 * (sum(part * hub_score) + max(stranded) / network_size)
    FROM (SELECT *, sum(hub_score * is_dead_end::INTEGER) OVER (PARTITION BY k) AS stranded FROM scores) s
    JOIN links ON links.k = s.k AND giver = country_iso3
    WHERE step < 20
    GROUP BY step, s.k, taker, network_size
)
SELECT k, country_iso3, hub_score FROM scores WHERE step = 20
