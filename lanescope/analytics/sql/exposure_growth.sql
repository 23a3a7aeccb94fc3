-- uses: backfill_exposure_years
WITH goods AS (
    SELECT importer_iso3, good, t, sum(value_usd)::BIGINT AS usd, sum(weight_metric_tons) AS tons
    FROM backfill_exposure_years
    GROUP BY ALL
)
SELECT importer_iso3, good, t, goods.usd AS value_usd, one_back.usd AS previous_value_usd,
       CASE WHEN one_back.usd > 0 THEN goods.usd / one_back.usd END AS growth_factor,
       goods.usd + coalesce(one_back.usd, 0) + coalesce(two_back.usd, 0) AS three_year_value_usd,
       row_number() OVER (PARTITION BY importer_iso3, t ORDER BY goods.usd DESC, goods.tons DESC, good) AS place
FROM goods
LEFT JOIN (SELECT * REPLACE (t + 1 AS t) FROM goods) one_back USING (importer_iso3, good, t)
LEFT JOIN (SELECT * REPLACE (t + 2 AS t) FROM goods) two_back USING (importer_iso3, good, t)
