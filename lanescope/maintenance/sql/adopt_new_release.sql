-- uses: delivered_flows, load_lookup_files, members
WITH steps(step_no, step) AS (VALUES (0, 'stored'), (1, 'trade'), (2, 'countries'), (3, 'risk_list'), (4, 'good_codes')),
records AS (
    SELECT file_name, true AS delivered, line_no AS priority,
           map(list(column_name ORDER BY column_name), list(field_text ORDER BY column_name)) AS f
    FROM load_lookup_files
    GROUP BY ALL
    UNION ALL
    SELECT 'countries.csv', false, country_code, MAP {
        'country_code': country_code::VARCHAR, 'country_name': country_name,
        'country_iso2': country_iso2, 'country_iso3': country_iso3
    } FROM countries
    UNION ALL
    SELECT 'risk_list.csv', false, 0, MAP {
        'country': country, 'good': good, 'forced_labor': forced_labor, 'forced_child_labor': forced_child_labor
    } FROM risk_list
    UNION ALL
    SELECT 'good_codes.csv', false, 0, MAP {'good': good, 'hts_code_us': hts_code_us} FROM good_codes
),
in_force AS MATERIALIZED (
    SELECT step_no, file_name, priority, f,
           coalesce(trim(regexp_replace(lower(f['country']), '[^a-z0-9]+', ' ', 'g')), '') AS country_norm,
           trim(regexp_replace(lower(f['good']), '[^a-z0-9]+', ' ', 'g')) AS good_norm,
           left(regexp_replace(f['hts_code_us'], '[^0-9]', '', 'g'), 6) AS hs_code
    FROM steps, records
    WHERE delivered = (
        file_name IN (SELECT file_name FROM lookup_lines)
        AND step_no > list_position(['countries.csv', 'risk_list.csv', 'good_codes.csv'], file_name)
    )
),
country_lines AS (
    SELECT step_no, priority, try_cast(f['country_code'] AS BIGINT) AS code, f['country_iso3'] AS iso3,
           [f['country_name'], f['country_iso2'], f['country_iso3']] AS names
    FROM in_force
    WHERE file_name = 'countries.csv' AND regexp_full_match(f['country_code'], ' *[-+]?[0-9]+ *') AND iso3 IS NOT NULL
),
codes AS (SELECT step_no, code, arg_max(iso3, priority) AS iso3 FROM country_lines GROUP BY ALL),
aliases AS (
    SELECT step_no, country_norm, arg_max(iso3, priority) AS iso3
    FROM (
        SELECT step_no, trim(regexp_replace(lower(name), '[^a-z0-9]+', ' ', 'g')) AS country_norm, iso3, priority
        FROM country_lines, unnest(names) AS offered(name)
        WHERE country_norm <> ''
        UNION ALL SELECT step_no, name_key, iso3, 'infinity'::DOUBLE FROM alias_overrides, steps
    )
    GROUP BY ALL
),
step_rules AS (
    SELECT DISTINCT step_no, iso3 AS origin_iso3, l.f['good'] AS good, m.hs_code
    FROM in_force l JOIN aliases USING (step_no, country_norm) JOIN in_force m USING (step_no, good_norm)
    WHERE l.file_name = 'risk_list.csv' AND 'X' IN (l.f['forced_labor'], l.f['forced_child_labor'])
      AND m.file_name = 'good_codes.csv' AND m.hs_code <> ''
),
step_flows AS (
    SELECT 0 AS step_no, t, i, j, k, v, q FROM trade_flows
    UNION ALL
    SELECT step_no, t, i, j, k, v, q
    FROM steps, (FROM trade_flows ANTI JOIN delivered_flows USING (t, i) UNION ALL BY NAME FROM delivered_flows)
    WHERE step_no > 0
),
matched AS (
    SELECT f.step_no, m.iso3, v, q
    FROM step_flows f
    JOIN codes e ON e.step_no = f.step_no AND e.code = i
    JOIN codes m ON m.step_no = f.step_no AND m.code = j
    JOIN step_rules r ON r.step_no = f.step_no AND origin_iso3 = e.iso3
    WHERE t = 2024 AND starts_with(regexp_replace(k, '[^0-9]', '', 'g'), hs_code)
),
sums AS (
    SELECT iso3 AS importer_iso3, step_no, step, (coalesce(sum(v), 0) * 1000)::BIGINT AS total_value_usd,
           coalesce(sum(q), 0)::DECIMAL(28, 3) AS total_weight_metric_tons
    FROM (FROM members, steps) LEFT JOIN matched USING (step_no, iso3)
    GROUP BY ALL
)
SELECT *, total_value_usd - lag(total_value_usd, 1, total_value_usd) OVER in_order AS change_usd,
       total_weight_metric_tons - lag(total_weight_metric_tons, 1, total_weight_metric_tons) OVER in_order
           AS change_metric_tons
FROM sums
WINDOW in_order AS (PARTITION BY importer_iso3 ORDER BY step_no)
