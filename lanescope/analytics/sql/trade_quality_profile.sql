SELECT t, i, count(*) AS row_count,
       count(*) FILTER (e.country_code IS NULL OR m.country_code IS NULL) AS unknown_country_rows,
       count(*) FILTER (k IS NULL OR NOT regexp_matches(k, '[0-9]')) AS blank_code_rows,
       count(*) FILTER (regexp_matches(k, '[0-9]') AND NOT regexp_full_match(k, '[0-9]{6}')) AS odd_code_rows,
       count(*) FILTER (v IS NULL) AS missing_value_rows,
       count(*) FILTER (q IS NULL) AS missing_weight_rows,
       count(*) FILTER (v <= 0 OR q <= 0) AS nonpositive_rows,
       count(DISTINCT nullif(left(regexp_replace(k, '[^0-9]', '', 'g'), 6), '')) AS product_count
FROM trade_flows LEFT JOIN countries e ON e.country_code = i LEFT JOIN countries m ON m.country_code = j
GROUP BY t, i
