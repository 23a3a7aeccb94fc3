SELECT trade_flows.*, e.country_iso3 AS exporter_iso3, m.country_iso3 AS importer_iso3
FROM trade_flows JOIN countries e ON e.country_code = i JOIN countries m ON m.country_code = j
