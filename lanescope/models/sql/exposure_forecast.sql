-- uses: backfill_exposure_years
WITH yearly AS (
    SELECT importer_iso3, exporter_iso3, good, t, sum(value_usd) AS usd
    FROM backfill_exposure_years
    WHERE t BETWEEN 2017 AND 2024
    GROUP BY ALL
),
filled AS (
    SELECT *, coalesce(usd, 0)::DOUBLE AS y, t - 2020.5::DOUBLE AS x
    FROM (SELECT DISTINCT importer_iso3, exporter_iso3, good, unnest(generate_series(2017, 2024)) AS t FROM yearly)
    LEFT JOIN yearly USING (importer_iso3, exporter_iso3, good, t)
)
SELECT importer_iso3, exporter_iso3, good, count(usd)::INTEGER AS active_years,
       sum(x * y) / sum(x * x) AS slope_usd,
       greatest(avg(y) + slope_usd * (2025 - 2020.5), 0) AS forecast_usd
FROM filled
GROUP BY importer_iso3, exporter_iso3, good
