-- uses: backfill_exposure_years
WITH goods AS (
    SELECT t, importer_iso3, good, sum(value_usd) AS usd, sum(weight_metric_tons) AS tons
    FROM backfill_exposure_years
    GROUP BY ALL
)
SELECT t, importer_iso3,
       sum(usd)::BIGINT AS total_value_usd,
       sum(tons)::DECIMAL(28, 3) AS total_weight_metric_tons,
       first(good ORDER BY usd DESC, tons DESC, good) AS top_good,
       max(usd)::BIGINT AS top_value_usd
FROM goods
GROUP BY ALL
