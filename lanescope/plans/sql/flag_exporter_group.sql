-- uses: sum_exposure
SELECT *, exporter_iso3 IN (SELECT iso3 FROM bloc_members WHERE bloc = 'EFTA') AS exporter_is_efta FROM sum_exposure
