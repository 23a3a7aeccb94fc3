-- uses: usable_revisions, risk_rules, members, clean_trade_flows
WITH sightings AS (
    SELECT e.country_iso3 AS exporter_iso3, m.country_iso3 AS importer_iso3, k, revision_id, received_at, t,
           (v::DECIMAL(28, 3) * 1000)::BIGINT AS value_usd
    FROM usable_revisions JOIN countries e ON e.country_code = i JOIN countries m ON m.country_code = j
    WHERE change_kind = 'upsert' AND v > 0 AND m.country_iso3 IN (SELECT iso3 FROM members)
      AND EXISTS (SELECT 1 FROM risk_rules WHERE origin_iso3 = e.country_iso3 AND starts_with(k, hs_code))
)
SELECT *
FROM sightings ANTI JOIN clean_trade_flows USING (exporter_iso3, importer_iso3, k)
QUALIFY row_number() OVER (PARTITION BY exporter_iso3, importer_iso3, k ORDER BY received_at, revision_id) = 1
