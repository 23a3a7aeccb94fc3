-- The header line of each report.
SELECT unnest(reports) AS report, header
FROM (VALUES
    (['subset'], 't,i,j,k,value_usd,weight_metric_tons,exporter_iso3,importer_iso3,'
                 || 'match_side,matched_country_iso3,good,hs_code'),
    (['by_origin'], 'importer_iso3,exporter_iso3,good,hs_code,value_usd,weight_metric_tons,exporter_is_efta'),
    (['summary'], 'importer_iso3,total_value_usd,total_weight_metric_tons,top_good,top_value_usd'),
    (['eu_bloc', 'eea_bloc'], 'importer_iso3,exporter_iso3,good,hs_code,value_usd,weight_metric_tons'),
    (['eu_bloc_summary', 'eea_bloc_summary'],
     'importer_iso3,total_value_usd,total_weight_metric_tons,top_good,top_value_usd,top_weight_metric_tons'),
    (['eu_bloc_top_products', 'eea_bloc_top_products'], 'good,value_usd,weight_metric_tons')
) AS layouts(reports, header)
