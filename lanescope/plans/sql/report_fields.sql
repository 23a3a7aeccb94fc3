-- Every field of every report as it is printed, before quoting. Weights are rounded half to even in exact arithmetic.
-- uses: report_headers, trade_subset, exposure_by_origin, importer_summary, bloc_exposure, bloc_summary, bloc_top_goods
WITH records AS (
    SELECT 'subset' AS report, row_no AS line_no, list_value(UNPACK(COLUMNS(* EXCLUDE row_no)::VARCHAR)) AS fields
    FROM trade_subset
    UNION ALL
    SELECT 'by_origin', row_no, list_value(UNPACK(COLUMNS(* EXCLUDE row_no)::VARCHAR)) FROM exposure_by_origin
    UNION ALL
    SELECT 'summary', row_number() OVER (ORDER BY importer_iso3), list_value(UNPACK(COLUMNS(*)::VARCHAR))
    FROM importer_summary
    UNION ALL
    SELECT lower(importer_iso3) || '_bloc', row_no, list_value(UNPACK(COLUMNS(* EXCLUDE row_no)::VARCHAR))
    FROM bloc_exposure
    UNION ALL
    SELECT lower(importer_iso3) || '_bloc_summary', 1, list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM bloc_summary
    UNION ALL
    SELECT lower(bloc) || '_bloc_top_products', row_no, [good, value_usd::VARCHAR, weight_metric_tons::VARCHAR]
    FROM bloc_top_goods
),
named AS (
    SELECT report, line_no, generate_subscripts(fields, 1) AS place,
           unnest(string_split(header, ',')) AS name, unnest(fields) AS field
    FROM records JOIN report_headers USING (report)
),
numbered AS (
    SELECT *, try_cast(field AS DECIMAL(28, 3)) AS amount FROM named
)
SELECT report, line_no, place, name,
       coalesce(CASE
           WHEN name LIKE '%value_usd' OR name LIKE '%weight_metric_tons'
               THEN format('{:,}', (CASE WHEN abs(amount) % 2 = 0.5 THEN trunc(amount) ELSE round(amount) END)::BIGINT)
           WHEN name = 'exporter_is_efta' THEN upper(field[1]) || field[2:]
           ELSE field
       END, '') AS text
FROM numbered
