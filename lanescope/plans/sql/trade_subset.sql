-- uses: project_report_columns
SELECT *,
       row_number() OVER (
           ORDER BY matched_country_iso3, good, hs_code, t, i, j, k,
                    value_usd NULLS FIRST, weight_metric_tons NULLS FIRST
       ) AS row_no
FROM project_report_columns
