-- uses: report_fields, members
WITH records AS (
    SELECT map(list(name ORDER BY place), list(text ORDER BY place)) AS f
    FROM report_fields
    WHERE report = 'subset'
    GROUP BY line_no
)
SELECT f['importer_iso3'] AS importer_iso3, f['exporter_iso3'] AS exporter_iso3, f['k'] AS k, f['good'] AS good,
       f['hs_code'] AS hs_code, f['value_usd'] AS value_usd, f['weight_metric_tons'] AS weight_metric_tons
FROM records
WHERE f['importer_iso3'] IN (SELECT iso3 FROM members)
