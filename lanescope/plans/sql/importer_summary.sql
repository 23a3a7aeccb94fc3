-- uses: importer_totals, top_good_per_importer
SELECT * FROM importer_totals JOIN top_good_per_importer USING (importer_iso3)
