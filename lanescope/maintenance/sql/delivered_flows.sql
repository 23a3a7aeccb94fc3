-- The typed flows of the readable trade lines, of any year.
-- uses: checked_trade_lines
SELECT file_name, line_no, try_cast(t AS INTEGER) AS t, try_cast(i AS BIGINT) AS i, try_cast(j AS BIGINT) AS j,
       left(regexp_replace(k, '[^0-9]', '', 'g'), 6) AS k,
       try_cast(v AS DECIMAL(18, 3)) AS v, try_cast(q AS DECIMAL(18, 3)) AS q
FROM checked_trade_lines
WHERE reason IS NULL AND regexp_matches(k, '[0-9]')
