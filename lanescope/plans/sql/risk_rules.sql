-- uses: flagged_listings, mapped_codes
SELECT origin_iso3, good, hs_code, count(*) AS listings
FROM flagged_listings JOIN mapped_codes USING (good_norm)
WHERE origin_iso3 IS NOT NULL
GROUP BY ALL
