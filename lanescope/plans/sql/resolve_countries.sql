-- uses: flagged_listings
SELECT country, good, country_norm, origin_iso3 AS country_iso3 FROM flagged_listings
