-- uses: sum_exposure, membership
WITH summed AS (
    SELECT bloc AS importer_iso3, exporter_iso3, good, hs_code,
           coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
           coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
    FROM sum_exposure e JOIN membership ON iso3 = e.importer_iso3
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (
           PARTITION BY importer_iso3 ORDER BY value_usd DESC, weight_metric_tons DESC, good, exporter_iso3, hs_code
       ) AS row_no
FROM summed
