-- uses: keyed_flows, usable_revisions, risk_rules, members
WITH vintages AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS vintage_month
    FROM flow_revisions
),
deciding AS (
    SELECT *
    FROM usable_revisions JOIN vintages ON date_trunc('month', make_timestamp(epoch_us(received_at))) <= vintage_month
    WHERE t = 2024
    QUALIFY row_number() OVER (PARTITION BY vintage_month, i, j, k ORDER BY published_at DESC, revision_id DESC) = 1
),
known_flows AS (
    SELECT vintage_month, i, j, k, v, q
    FROM (SELECT * FROM keyed_flows, vintages WHERE t = 2024) ANTI JOIN deciding USING (vintage_month, i, j, k)
    UNION ALL SELECT vintage_month, i, j, k, v, q FROM deciding WHERE change_kind = 'upsert'
)
SELECT vintage_month, m.country_iso3 AS importer_iso3,
       (coalesce(sum(v), 0) * 1000)::BIGINT AS total_value_usd,
       coalesce(sum(q), 0)::DECIMAL(28, 3) AS total_weight_metric_tons
FROM known_flows JOIN countries e ON e.country_code = i JOIN countries m ON m.country_code = j
JOIN risk_rules ON origin_iso3 = e.country_iso3 AND starts_with(k, hs_code)
WHERE m.country_iso3 IN (SELECT iso3 FROM members)
GROUP BY ALL
