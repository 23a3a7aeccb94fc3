-- uses: screened_flows, risk_rules
WITH pairs AS (
    SELECT *, starts_with(k, hs_code) AS correct, starts_with(k::INTEGER::VARCHAR, hs_code) AS damaged
    FROM screened_flows JOIN risk_rules ON origin_iso3 = exporter_iso3
    WHERE t = 2024 AND to_member
)
SELECT exporter_iso3, good, hs_code,
       count(*) FILTER (correct) AS missed_flows,
       coalesce(sum(value_usd) FILTER (correct), 0)::BIGINT AS missed_value_usd,
       count(*) FILTER (damaged) AS false_flows,
       coalesce(sum(value_usd) FILTER (damaged), 0)::BIGINT AS false_value_usd
FROM pairs
WHERE correct <> damaged
GROUP BY ALL
