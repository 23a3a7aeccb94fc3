-- uses: all_listings, flows_by_good
WITH pairs AS (
    SELECT origin_iso3 AS exporter_iso3, good_norm,
           CASE count(edition_year) WHEN count(*) THEN 'added' WHEN 0 THEN 'removed' ELSE 'kept' END AS status
    FROM all_listings
    WHERE flagged AND (edition_year IS NULL OR edition_year = (SELECT max(edition_year) FROM risk_editions))
    GROUP BY origin_iso3, good_norm
)
SELECT importer_iso3, exporter_iso3, good_norm, status,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM flows_by_good JOIN pairs USING (exporter_iso3, good_norm)
WHERE t = 2024 AND to_member
GROUP BY ALL
