-- uses: flag_exporter_group
SELECT *,
       row_number() OVER (
           ORDER BY importer_iso3, value_usd DESC, weight_metric_tons DESC, good, exporter_iso3, hs_code
       ) AS row_no
FROM flag_exporter_group
