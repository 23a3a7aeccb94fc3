-- uses: screened_flows, prefix_join, membership
SELECT exporter_iso3, good,
       coalesce(sum(value_usd), 0)::BIGINT AS world_value_usd,
       coalesce(sum(value_usd) FILTER (bloc IS NOT NULL), 0)::BIGINT AS eu_value_usd,
       coalesce(sum(value_usd) FILTER (to_member), 0)::BIGINT AS eea_value_usd,
       count(DISTINCT importer_iso3) AS market_count,
       CASE WHEN world_value_usd > 0 THEN eea_value_usd / world_value_usd END AS eea_share
FROM screened_flows
JOIN (SELECT DISTINCT exporter_iso3, k, good FROM prefix_join) USING (exporter_iso3, k)
LEFT JOIN membership ON iso3 = importer_iso3 AND bloc = 'EU'
WHERE t = 2024
GROUP BY exporter_iso3, good
