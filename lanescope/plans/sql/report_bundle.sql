-- uses: report_headers, report_fields
SELECT report, 0::BIGINT AS line_no, header AS line_text FROM report_headers
UNION ALL
SELECT report, line_no,
       string_agg(
           CASE WHEN regexp_matches(text, '[,"\r\n]') THEN '"' || replace(text, '"', '""') || '"' ELSE text END,
           ',' ORDER BY place
       )
FROM report_fields
GROUP BY report, line_no
