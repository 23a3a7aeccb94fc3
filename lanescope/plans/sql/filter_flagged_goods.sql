-- uses: flagged_listings, risk_rules, clean_trade_flows
WITH trade AS (
    SELECT origin_iso3, good, count(*) AS flow_count, sum(value_usd)::BIGINT AS value_usd,
           sum(weight_metric_tons)::DECIMAL(28, 3) AS weight_metric_tons
    FROM (SELECT origin_iso3, good, list(hs_code) AS codes FROM risk_rules GROUP BY ALL)
    JOIN clean_trade_flows ON origin_iso3 = exporter_iso3
    WHERE t = 2024 AND list_bool_or([starts_with(k, code) FOR code IN codes])
    GROUP BY ALL
)
SELECT country, good, child_labor, forced_labor, forced_child_labor, origin_iso3 AS country_iso3,
       coalesce(flow_count, 0) AS flow_count,
       coalesce(value_usd, 0) AS value_usd,
       coalesce(weight_metric_tons, 0) AS weight_metric_tons
FROM flagged_listings LEFT JOIN trade USING (origin_iso3, good)
