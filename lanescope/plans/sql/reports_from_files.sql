-- uses: load_trade_files, load_lookup_files, members
WITH records AS (
    SELECT file_name, line_no, map(list(column_name ORDER BY column_name), list(field_text ORDER BY column_name)) AS f
    FROM load_lookup_files
    GROUP BY ALL
),
country_lines AS (
    SELECT line_no, try_cast(f['country_code'] AS BIGINT) AS code, f['country_iso3'] AS iso3,
           [f['country_name'], f['country_iso2'], f['country_iso3']] AS names
    FROM records
    WHERE file_name = 'countries.csv' AND regexp_full_match(f['country_code'], ' *[-+]?[0-9]+ *') AND iso3 IS NOT NULL
),
codes AS (SELECT code, arg_max(iso3, line_no) AS iso3 FROM country_lines GROUP BY code),
aliases AS (
    SELECT name_key, arg_max(iso3, priority) AS iso3
    FROM (
        SELECT trim(regexp_replace(lower(name), '[^a-z0-9]+', ' ', 'g')) AS name_key, iso3, line_no AS priority
        FROM country_lines, unnest(names) AS offered(name)
        WHERE name_key <> ''
        UNION ALL SELECT name_key, iso3, 'infinity'::DOUBLE FROM alias_overrides
    )
    GROUP BY name_key
),
keyed AS (
    SELECT file_name, f,
           coalesce(trim(regexp_replace(lower(f['country']), '[^a-z0-9]+', ' ', 'g')), '') AS country_norm,
           trim(regexp_replace(lower(f['good']), '[^a-z0-9]+', ' ', 'g')) AS good_norm,
           left(regexp_replace(f['hts_code_us'], '[^0-9]', '', 'g'), 6) AS hs_code
    FROM records
),
delivered_rules AS (
    SELECT DISTINCT iso3 AS origin_iso3, l.f['good'] AS good, m.hs_code
    FROM keyed l JOIN aliases ON name_key = l.country_norm JOIN keyed m USING (good_norm)
    WHERE l.file_name = 'risk_list.csv' AND 'X' IN (l.f['forced_labor'], l.f['forced_child_labor'])
      AND m.file_name = 'good_codes.csv' AND m.hs_code <> ''
),
goods AS (
    SELECT m.iso3 AS importer_iso3, good, coalesce(sum(v), 0) * 1000 AS usd, coalesce(sum(q), 0) AS tons
    FROM load_trade_files JOIN codes e ON e.code = i JOIN codes m ON m.code = j
    JOIN delivered_rules ON origin_iso3 = e.iso3 AND starts_with(k, hs_code)
    WHERE m.iso3 IN (SELECT iso3 FROM members)
    GROUP BY ALL
),
importers AS (
    SELECT importer_iso3, sum(usd) AS usd, sum(tons) AS tons, max(usd) AS top_usd,
           first(good ORDER BY usd DESC, tons DESC, good) AS top_good
    FROM goods
    GROUP BY importer_iso3
)
SELECT importer_iso3,
       format('{:,}', usd::BIGINT) AS total_value_usd,
       format('{:,}', (CASE WHEN abs(tons) % 2 = 0.5 THEN trunc(tons) ELSE round(tons) END)::BIGINT)
           AS total_weight_metric_tons,
       top_good,
       format('{:,}', top_usd::BIGINT) AS top_value_usd
FROM importers
