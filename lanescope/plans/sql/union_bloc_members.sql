-- uses: membership, clean_trade_flows
SELECT bloc, iso3, count(t) AS flow_count,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM membership LEFT JOIN clean_trade_flows ON importer_iso3 = iso3 AND t = 2024
GROUP BY ALL
