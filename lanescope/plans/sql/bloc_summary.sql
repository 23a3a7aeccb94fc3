-- uses: bloc_good_totals, bloc_top_goods
WITH whole AS (
    SELECT bloc, sum(value_usd) AS value_usd, sum(weight_metric_tons) AS weight FROM bloc_good_totals GROUP BY bloc
)
SELECT bloc AS importer_iso3,
       coalesce(whole.value_usd, 0)::BIGINT AS total_value_usd,
       coalesce(whole.weight, 0)::DECIMAL(28, 3) AS total_weight_metric_tons,
       coalesce(top.good, '') AS top_good,
       coalesce(top.value_usd, 0) AS top_value_usd,
       coalesce(top.weight_metric_tons, 0) AS top_weight_metric_tons
FROM (VALUES ('EU'), ('EEA')) AS blocs(bloc)
LEFT JOIN whole USING (bloc)
LEFT JOIN (SELECT * FROM bloc_top_goods WHERE row_no = 1) top USING (bloc)
