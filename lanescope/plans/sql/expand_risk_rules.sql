-- uses: flagged_listings, mapped_codes, prefix_join
WITH trade AS (
    SELECT origin_iso3, good, hs_code, count(*) AS flow_count, sum(value_usd)::BIGINT AS value_usd,
           sum(weight_metric_tons)::DECIMAL(28, 3) AS weight_metric_tons
    FROM prefix_join
    GROUP BY ALL
)
SELECT country, origin_iso3, good, hs_code,
       coalesce(flow_count, 0) AS flow_count,
       coalesce(value_usd, 0) AS value_usd,
       coalesce(weight_metric_tons, 0) AS weight_metric_tons
FROM flagged_listings JOIN mapped_codes USING (good_norm) LEFT JOIN trade USING (origin_iso3, good, hs_code)
WHERE origin_iso3 IS NOT NULL
