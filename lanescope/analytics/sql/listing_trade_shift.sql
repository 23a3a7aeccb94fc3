-- uses: all_listings, flows_by_good
WITH pairs AS (
    SELECT origin_iso3, good_norm, min(edition_year) AS listed_year FROM all_listings WHERE flagged GROUP BY ALL
)
SELECT origin_iso3, pairs.good_norm, listed_year,
       coalesce(sum(value_usd) FILTER (to_member AND t < listed_year), 0)::BIGINT AS member_before_usd,
       coalesce(sum(value_usd) FILTER (to_member AND t = listed_year), 0)::BIGINT AS member_after_usd,
       coalesce(sum(value_usd) FILTER (NOT to_member AND t < listed_year), 0)::BIGINT AS other_before_usd,
       coalesce(sum(value_usd) FILTER (NOT to_member AND t = listed_year), 0)::BIGINT AS other_after_usd
FROM flows_by_good f JOIN pairs ON origin_iso3 = exporter_iso3 AND pairs.good_norm = f.good_norm
WHERE t IN (listed_year - 1, listed_year)
GROUP BY ALL
