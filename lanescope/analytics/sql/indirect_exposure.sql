-- uses: network_lanes, network_countries
SELECT onward.importer_iso3, hub.country_iso3 AS hub_iso3, inbound.exporter_iso3 AS origin_iso3,
       count(*) AS product_count,
       sum(inbound.value_usd::DOUBLE * onward.value_usd / throughput) AS indirect_value_usd
FROM network_countries hub
JOIN network_lanes inbound ON inbound.k = hub.k AND inbound.importer_iso3 = hub.country_iso3
JOIN network_lanes onward ON onward.k = hub.k AND onward.exporter_iso3 = hub.country_iso3
WHERE inbound.at_risk AND NOT onward.at_risk AND onward.to_member AND onward.importer_iso3 <> inbound.exporter_iso3
GROUP BY ALL
