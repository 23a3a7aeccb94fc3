-- uses: country_aliases, clean_trade_flows
SELECT name_key, iso3, is_override, count(t) AS flow_count,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM country_aliases LEFT JOIN clean_trade_flows ON exporter_iso3 = iso3 AND t = 2024
GROUP BY ALL
