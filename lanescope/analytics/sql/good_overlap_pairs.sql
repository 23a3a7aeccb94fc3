-- uses: good_claims
SELECT good AS good_a, good_b, count(*) AS flow_count,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM good_claims JOIN (SELECT flow_no, good AS good_b FROM good_claims) USING (flow_no)
WHERE t = 2024 AND good < good_b
GROUP BY ALL
