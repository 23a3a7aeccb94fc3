-- uses: project_report_columns
SELECT * EXCLUDE (match_side, matched_country_iso3) FROM project_report_columns
