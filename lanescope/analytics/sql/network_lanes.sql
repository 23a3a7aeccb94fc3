-- The lanes between different countries.
-- uses: lanes
SELECT * FROM lanes WHERE exporter_iso3 <> importer_iso3
