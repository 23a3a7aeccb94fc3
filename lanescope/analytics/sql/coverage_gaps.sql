-- uses: flagged_listings, mapped_codes, risk_rules, prefix_join
SELECT 'good_without_code' AS gap_kind, NULL::VARCHAR AS iso3, NULL::BIGINT AS country_code, good,
       NULL::VARCHAR AS hs_code
FROM flagged_listings ANTI JOIN mapped_codes USING (good_norm)
WHERE good IS NOT NULL
UNION
SELECT 'origin_not_in_countries', origin_iso3, NULL, NULL, NULL
FROM flagged_listings ANTI JOIN countries ON country_iso3 = origin_iso3
WHERE origin_iso3 IS NOT NULL
UNION
SELECT 'member_not_in_countries', iso3, NULL, NULL, NULL FROM bloc_members ANTI JOIN countries ON country_iso3 = iso3
UNION
SELECT 'unknown_country_code', NULL, code, NULL, NULL
FROM (SELECT unnest([i, j]) AS code FROM trade_flows) ANTI JOIN countries ON country_code = code
WHERE code IS NOT NULL
UNION
SELECT 'rule_without_flow', origin_iso3, NULL, good, hs_code
FROM risk_rules ANTI JOIN prefix_join USING (origin_iso3, good, hs_code)
