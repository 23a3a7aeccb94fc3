-- uses: clean_trade_flows
SELECT country_code, country_iso3, count(t) AS flow_count,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM countries LEFT JOIN clean_trade_flows ON i = country_code AND t = 2024
GROUP BY ALL
