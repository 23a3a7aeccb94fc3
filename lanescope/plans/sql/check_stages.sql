-- uses: flagged_listings, mapped_codes, matches, project_report_columns
SELECT *, row_count > 0 AS ok
FROM (
    SELECT 'origins' AS stage, count(DISTINCT origin_iso3) AS row_count FROM flagged_listings
    UNION ALL SELECT 'mapped_goods', count(*) FROM flagged_listings JOIN mapped_codes USING (good_norm)
    UNION ALL SELECT 'subset', count(*) FROM project_report_columns
    UNION ALL SELECT 'scoped_matches', count(*) FROM matches WHERE t = 2024 AND to_member
)
