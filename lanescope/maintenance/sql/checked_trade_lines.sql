-- Every non-empty trade line after its header, with its flow fields as text and the reason to reject it, if any.
WITH bodies AS (
    SELECT *, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS body FROM trade_lines
),
split AS (
    SELECT *,
           CASE WHEN regexp_full_match(body || ',', '(( *"([^"]|"")*" *|[^,"]*),)*') THEN [
               trim(CASE WHEN starts_with(trim(field, ' '), '"') THEN replace(trim(field, ' ')[2:-2], '""', '"')
                         ELSE field END, ' ')
               FOR field IN regexp_extract_all(body || ',', '( *"(?:[^"]|"")*" *|[^,"]*),', 1)
           ] END AS fields
    FROM bodies
    WHERE body <> ''
),
bound AS (
    SELECT l.file_name, l.line_no, l.line_text, len(l.fields) = len(h.fields) AS well_shaped,
           list_sort([name FOR name IN h.fields IF name IN ('t', 'i', 'j', 'k', 'v', 'q')]) AS flow_names,
           l.fields[list_position(h.fields, 't')] AS t, l.fields[list_position(h.fields, 'i')] AS i,
           l.fields[list_position(h.fields, 'j')] AS j, l.fields[list_position(h.fields, 'k')] AS k,
           l.fields[list_position(h.fields, 'v')] AS v, l.fields[list_position(h.fields, 'q')] AS q
    FROM split l LEFT JOIN split h ON h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_no > 1
)
SELECT file_name, line_no, line_text, t, i, j, k, v, q,
       CASE
           WHEN flow_names IS DISTINCT FROM ['i', 'j', 'k', 'q', 't', 'v'] THEN 'bad_header'
           WHEN well_shaped IS NOT TRUE THEN 'bad_shape'
           WHEN NOT list_bool_and([regexp_full_match(field, '[0-9]{1,9}') FOR field IN [t, i, j]]) THEN 'bad_key'
           WHEN NOT list_bool_and([
               field IN ('', 'NA') OR regexp_full_match(field, '-?[0-9]{1,15}(\.[0-9]{1,3})?') FOR field IN [v, q]
           ]) THEN 'bad_amount'
       END AS reason
FROM bound
