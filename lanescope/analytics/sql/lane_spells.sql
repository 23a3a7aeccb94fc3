-- uses: screened_flows
WITH yearly AS (
    SELECT exporter_iso3, importer_iso3, k, t, sum(value_usd) AS usd,
           t - 1 - lag(t) OVER (PARTITION BY exporter_iso3, importer_iso3, k ORDER BY t) AS idle_years
    FROM screened_flows
    WHERE to_member AND at_risk AND value_usd > 0
    GROUP BY exporter_iso3, importer_iso3, k, t
),
numbered AS (
    SELECT *, count(*) FILTER (idle_years > 0) OVER (PARTITION BY exporter_iso3, importer_iso3, k ORDER BY t) AS spell
    FROM yearly
)
SELECT exporter_iso3, importer_iso3, k, min(t) AS first_year, max(t) AS last_year, sum(usd)::BIGINT AS value_usd,
       nullif(max(idle_years), 0) AS gap_years
FROM numbered
GROUP BY exporter_iso3, importer_iso3, k, spell
