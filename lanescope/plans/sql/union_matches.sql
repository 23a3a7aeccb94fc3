-- uses: flagged_listings, mapped_codes, clean_trade_flows
WITH rule_sets AS (
    SELECT rule_set, origin_iso3, good, hs_code, count(*) AS listings
    FROM (
        SELECT 'forced_labor' AS rule_set, * FROM flagged_listings WHERE forced_labor = 'X'
        UNION ALL SELECT 'forced_child_labor', * FROM flagged_listings WHERE forced_child_labor = 'X'
    )
    JOIN mapped_codes USING (good_norm)
    GROUP BY ALL
)
SELECT rule_set, f.*, origin_iso3, good, hs_code, listings
FROM clean_trade_flows f JOIN rule_sets ON origin_iso3 = exporter_iso3 AND starts_with(k, hs_code)
WHERE t = 2024
