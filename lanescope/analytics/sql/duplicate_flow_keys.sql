-- uses: keyed_flows
SELECT t, i, j, k, count(*) AS row_count, count(DISTINCT [v, q]) AS variant_count,
       (min(v)::DECIMAL(28, 3) * 1000)::BIGINT AS min_value_usd,
       (max(v)::DECIMAL(28, 3) * 1000)::BIGINT AS max_value_usd
FROM keyed_flows
GROUP BY ALL
HAVING count(*) > 1
