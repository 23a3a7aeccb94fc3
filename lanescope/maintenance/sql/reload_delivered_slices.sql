-- uses: delivered_flows
SELECT t, i, replaced, count(*) AS row_count,
       (coalesce(sum(v), 0) * 1000)::BIGINT AS value_usd,
       coalesce(sum(q), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM (
    SELECT t, i, false AS replaced, v, q FROM trade_flows ANTI JOIN delivered_flows USING (t, i)
    UNION ALL SELECT t, i, true, v, q FROM delivered_flows
)
GROUP BY ALL
