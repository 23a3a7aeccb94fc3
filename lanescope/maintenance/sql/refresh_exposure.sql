-- uses: sum_exposure, revised_exposure
SELECT importer_iso3, exporter_iso3, good, hs_code, new.value_usd, new.weight_metric_tons,
       old.value_usd AS old_value_usd, old.weight_metric_tons AS old_weight_metric_tons,
       CASE
           WHEN old.value_usd IS NULL THEN 'added'
           WHEN new.value_usd IS NULL THEN 'removed'
           WHEN old.value_usd <> new.value_usd OR old.weight_metric_tons <> new.weight_metric_tons THEN 'changed'
           ELSE 'same'
       END AS status
FROM sum_exposure old FULL JOIN revised_exposure new USING (importer_iso3, exporter_iso3, good, hs_code)
