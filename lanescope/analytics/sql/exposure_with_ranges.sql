-- uses: flagged_listings, screened_flows
WITH entries AS (
    SELECT trim(regexp_replace(lower(good), '[^a-z0-9]+', ' ', 'g')) AS good_norm,
           left(regexp_replace(hts_code_us, '[^0-9]', '', 'g'), 6) AS code_key,
           regexp_extract(hts_code_us, '^ *([0-9]{1,6}) *- *([0-9]{1,6}) *$', 1) AS low,
           regexp_extract(hts_code_us, '^ *([0-9]{1,6}) *- *([0-9]{1,6}) *$', 2) AS high,
           low <> '' AND length(low) = length(high) AND low <= high AS is_range
    FROM good_codes
),
codes AS (
    SELECT good_norm, code_key AS hs_code FROM entries WHERE NOT is_range AND code_key <> ''
    UNION
    SELECT good_norm, lpad(unnest(generate_series(low::INTEGER, high::INTEGER))::VARCHAR, length(low)::INTEGER, '0')
    FROM entries
    WHERE is_range
)
SELECT importer_iso3, exporter_iso3, good, hs_code,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM screened_flows
JOIN (SELECT DISTINCT origin_iso3, good, hs_code FROM flagged_listings JOIN codes USING (good_norm))
  ON origin_iso3 = exporter_iso3 AND starts_with(k, hs_code)
WHERE t = 2024 AND to_member
GROUP BY ALL
