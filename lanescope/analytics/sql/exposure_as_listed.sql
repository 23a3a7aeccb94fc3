-- uses: all_listings, mapped_codes, screened_flows
WITH dated AS (
    SELECT *, (SELECT max(edition_year) FROM risk_editions WHERE edition_year <= t) AS edition_year
    FROM screened_flows
    WHERE to_member
)
SELECT t, importer_iso3, edition_year, count(*) AS flow_count,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM dated
WHERE EXISTS (
    SELECT 1 FROM all_listings l JOIN mapped_codes USING (good_norm)
    WHERE flagged AND l.edition_year = dated.edition_year AND origin_iso3 = exporter_iso3 AND starts_with(k, hs_code)
)
GROUP BY ALL
