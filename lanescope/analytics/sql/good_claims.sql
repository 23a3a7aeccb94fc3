-- Each flow into a member once per good that it matches.
-- uses: numbered_matches
SELECT DISTINCT flow_no, t, importer_iso3, exporter_iso3, good, value_usd, weight_metric_tons FROM numbered_matches
