-- uses: exposure_by_origin
SELECT * EXCLUDE exporter_is_efta FROM exposure_by_origin
