-- uses: bloc_good_totals
SELECT *, row_number() OVER (PARTITION BY bloc ORDER BY value_usd DESC, weight_metric_tons DESC, good) AS row_no
FROM bloc_good_totals
QUALIFY row_no <= 20
