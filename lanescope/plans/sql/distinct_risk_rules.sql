-- uses: risk_rules, prefix_join, members
WITH trade AS (
    SELECT origin_iso3, good, hs_code, count(*) AS flow_count, sum(value_usd)::BIGINT AS value_usd,
           sum(weight_metric_tons)::DECIMAL(28, 3) AS weight_metric_tons
    FROM prefix_join
    WHERE importer_iso3 IN (SELECT iso3 FROM members)
    GROUP BY ALL
)
SELECT origin_iso3, good, hs_code, listings,
       coalesce(flow_count, 0) AS flow_count,
       coalesce(value_usd, 0) AS value_usd,
       coalesce(weight_metric_tons, 0) AS weight_metric_tons
FROM risk_rules LEFT JOIN trade USING (origin_iso3, good, hs_code)
