-- uses: numbered_matches
SELECT importer_iso3, exporter_iso3, good, hs_code,
       coalesce(sum(value_usd), 0)::BIGINT AS value_usd,
       coalesce(sum(weight_metric_tons), 0)::DECIMAL(28, 3) AS weight_metric_tons,
       count(*) AS flow_count
FROM (
    SELECT *
    FROM numbered_matches
    WHERE t = 2024
    QUALIFY row_number() OVER (PARTITION BY flow_no ORDER BY length(hs_code) DESC, good) = 1
)
GROUP BY ALL
