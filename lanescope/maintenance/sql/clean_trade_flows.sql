SELECT t, i, j,
       left(regexp_replace(k, '[^0-9]', '', 'g'), 6) AS k,
       e.country_iso3 AS exporter_iso3,
       m.country_iso3 AS importer_iso3,
       (v::DECIMAL(28, 3) * 1000)::BIGINT AS value_usd,
       q AS weight_metric_tons
FROM trade_flows JOIN countries e ON e.country_code = i JOIN countries m ON m.country_code = j
WHERE t IS NOT NULL AND regexp_matches(k, '[0-9]')
