-- uses: sum_exposure
WITH summed AS (
    SELECT importer_iso3, exporter_iso3, good,
           coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
           coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
    FROM sum_exposure
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (own ORDER BY value_usd DESC, weight_metric_tons DESC, good, exporter_iso3) AS value_place,
       row_number() OVER (own ORDER BY weight_metric_tons DESC, value_usd DESC, good, exporter_iso3) AS weight_place,
       CASE WHEN sum(value_usd) OVER own > 0 THEN value_usd / sum(value_usd) OVER own END AS value_share
FROM summed
WINDOW own AS (PARTITION BY importer_iso3)
QUALIFY value_place <= 20 OR weight_place <= 20
