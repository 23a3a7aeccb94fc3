-- uses: importer_good_totals
SELECT importer_iso3, good AS top_good, value_usd AS top_value_usd
FROM importer_good_totals
QUALIFY row_number() OVER (PARTITION BY importer_iso3 ORDER BY value_usd DESC, weight_metric_tons DESC, good) = 1
