-- uses: members, risk_rules
WITH sorted_flows AS (
    SELECT v, q,
           CASE
               WHEN t IS DISTINCT FROM 2024 THEN 'other_year'
               WHEN coalesce(digits, '') = '' THEN 'blank_code'
               WHEN e.country_iso3 IS NULL THEN 'unknown_exporter'
               WHEN m.country_iso3 IS NULL THEN 'unknown_importer'
               WHEN m.country_iso3 NOT IN (SELECT iso3 FROM members) THEN 'importer_not_member'
               WHEN e.country_iso3 NOT IN (SELECT origin_iso3 FROM risk_rules) THEN 'origin_not_listed'
               WHEN NOT EXISTS (
                   SELECT 1 FROM risk_rules WHERE origin_iso3 = e.country_iso3 AND starts_with(digits, hs_code)
               ) THEN 'product_not_listed'
               ELSE 'matched'
           END AS outcome
    FROM (SELECT *, regexp_replace(k, '[^0-9]', '', 'g') AS digits FROM trade_flows)
    LEFT JOIN countries e ON e.country_code = i
    LEFT JOIN countries m ON m.country_code = j
)
SELECT outcomes.outcome, count(sorted_flows.outcome) AS flow_count,
       (coalesce(sum(v), 0) * 1000)::BIGINT AS value_usd,
       coalesce(sum(q), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM unnest([
    'other_year', 'blank_code', 'unknown_exporter', 'unknown_importer',
    'importer_not_member', 'origin_not_listed', 'product_not_listed', 'matched'
]) AS outcomes(outcome)
LEFT JOIN sorted_flows ON sorted_flows.outcome = outcomes.outcome
GROUP BY ALL
