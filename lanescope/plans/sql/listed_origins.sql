-- uses: flagged_listings, clean_trade_flows
SELECT iso3, count(t) AS flow_count,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM (SELECT DISTINCT origin_iso3 AS iso3 FROM flagged_listings WHERE origin_iso3 IS NOT NULL)
LEFT JOIN clean_trade_flows ON exporter_iso3 = iso3 AND t = 2024
GROUP BY ALL
