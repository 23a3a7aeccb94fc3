-- uses: convert_units
SELECT t, i, j, k,
       coalesce(format('{:,}', usd), '') AS value_usd,
       coalesce(format('{:,}', (CASE WHEN abs(tons) % 2 = 0.5 THEN trunc(tons) ELSE round(tons) END)::BIGINT), '')
           AS weight_metric_tons
FROM convert_units AS flows(t, i, j, k, usd, tons)
