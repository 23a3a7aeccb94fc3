-- uses: lanes
WITH laid_out AS (
    SELECT *,
           sum(value_usd) OVER (PARTITION BY importer_iso3 ORDER BY exporter_iso3, k) AS stretch_end,
           sum(value_usd) OVER (PARTITION BY importer_iso3) AS whole
    FROM lanes
    WHERE to_member AND at_risk
)
SELECT importer_iso3, exporter_iso3, k, value_usd, count(*)::INTEGER AS hits
FROM laid_out, generate_series(1, 25) AS points(n)
WHERE 50 * (stretch_end - value_usd) < (2 * n - 1) * whole AND (2 * n - 1) * whole <= 50 * stretch_end
GROUP BY ALL
