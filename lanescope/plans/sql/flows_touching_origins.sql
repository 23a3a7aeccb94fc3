-- uses: clean_trade_flows, flagged_listings
SELECT *
FROM (
    SELECT exporter_iso3, importer_iso3, k, value_usd, weight_metric_tons,
           EXISTS (SELECT 1 FROM flagged_listings WHERE origin_iso3 = exporter_iso3) AS exporter_listed,
           EXISTS (SELECT 1 FROM flagged_listings WHERE origin_iso3 = importer_iso3) AS importer_listed
    FROM clean_trade_flows
    WHERE t = 2024
)
WHERE exporter_listed OR importer_listed
