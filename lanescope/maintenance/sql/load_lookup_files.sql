WITH bodies AS (
    SELECT file_name, line_no, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS body
    FROM lookup_lines
    WHERE file_name IN ('countries.csv', 'risk_list.csv', 'good_codes.csv')
),
split AS (
    SELECT file_name, line_no, [
               CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] AS fields
    FROM bodies
    WHERE body <> '' AND regexp_full_match(body || ',', '(("([^"]|"")*"|[^,"]*),)*')
)
SELECT l.file_name, l.line_no, unnest(h.fields) AS column_name, nullif(unnest(l.fields), '') AS field_text
FROM split l JOIN split h ON h.file_name = l.file_name AND h.line_no = 1
WHERE l.line_no > 1 AND len(l.fields) = len(h.fields)
