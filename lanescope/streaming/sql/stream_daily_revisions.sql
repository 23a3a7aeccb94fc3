-- uses: usable_revisions, risk_rules
WITH timely AS (
    SELECT make_timestamp(epoch_us(published_at))::DATE AS published_day, country_iso3 AS exporter_iso3, change_kind,
           EXISTS (SELECT 1 FROM risk_rules WHERE origin_iso3 = country_iso3 AND starts_with(k, hs_code)) AS at_risk
    FROM usable_revisions JOIN countries ON country_code = i
    WHERE NOT is_late
)
SELECT published_day, exporter_iso3,
       count(*) FILTER (change_kind = 'upsert') AS upsert_count,
       count(*) FILTER (change_kind = 'delete') AS delete_count,
       count(*) FILTER (at_risk) AS at_risk_count
FROM timely
GROUP BY ALL
