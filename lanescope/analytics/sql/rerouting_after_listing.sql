-- uses: all_listings, flows_by_good
WITH pairs AS (
    SELECT origin_iso3, good_norm, min(edition_year) AS listed_year FROM all_listings WHERE flagged GROUP BY ALL
),
rises AS MATERIALIZED (
    SELECT good_norm, t + shift AS listed_year, exporter_iso3, if(to_member, 'members', importer_iso3) AS market,
           sum(value_usd * (1 - 2 * shift))::BIGINT AS rise
    FROM flows_by_good, (VALUES (0), (1)) AS shifts(shift)
    WHERE value_usd > 0 AND exporter_iso3 <> importer_iso3
    GROUP BY ALL
)
SELECT p.origin_iso3, p.good_norm, inflow.market AS hub_iso3, p.listed_year,
       -direct.rise AS direct_drop_usd, inflow.rise AS hub_inflow_rise_usd, outflow.rise AS hub_outflow_rise_usd,
       least(-direct.rise, inflow.rise, outflow.rise) AS suspect_value_usd
FROM pairs p
JOIN rises direct ON (direct.good_norm, direct.listed_year, direct.exporter_iso3) = (p.good_norm, p.listed_year, p.origin_iso3)
JOIN rises inflow ON (inflow.good_norm, inflow.listed_year, inflow.exporter_iso3) = (p.good_norm, p.listed_year, p.origin_iso3)
JOIN rises outflow ON (outflow.good_norm, outflow.listed_year, outflow.exporter_iso3) = (p.good_norm, p.listed_year, inflow.market)
WHERE direct.market = 'members' AND outflow.market = 'members' AND suspect_value_usd > 0
  AND NOT EXISTS (
      FROM all_listings hub
      WHERE flagged AND edition_year = p.listed_year AND hub.good_norm = p.good_norm AND hub.origin_iso3 = inflow.market
  )
