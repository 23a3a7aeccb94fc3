-- Each country in each product's network, with its trade and whether it is listed for the product.
-- uses: network_lanes, risk_rules
SELECT k, country_iso3, sum(exported) AS exports, greatest(sum(exported), sum(imported)) AS throughput,
       count(*) OVER (PARTITION BY k) AS network_size,
       EXISTS (SELECT 1 FROM risk_rules WHERE origin_iso3 = country_iso3 AND starts_with(k, hs_code)) AS listed
FROM (
    SELECT k, exporter_iso3 AS country_iso3, value_usd AS exported, 0 AS imported FROM network_lanes
    UNION ALL SELECT k, importer_iso3, 0, value_usd FROM network_lanes
)
GROUP BY k, country_iso3
