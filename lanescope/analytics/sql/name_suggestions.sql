-- uses: flagged_listings, country_aliases, mapped_codes
WITH known AS (
    SELECT 'country' AS name_kind, name_key FROM country_aliases UNION SELECT 'good', good_norm FROM mapped_codes
),
missing AS (
    SELECT 'country' AS name_kind, country_norm AS name_key FROM flagged_listings WHERE country_norm <> ''
    UNION SELECT 'good', good_norm FROM flagged_listings WHERE good_norm <> ''
    EXCEPT SELECT * FROM known
),
nearest AS (
    SELECT name_kind, missing.name_key, known.name_key AS suggestion,
           levenshtein(missing.name_key, known.name_key)::INTEGER AS edit_distance
    FROM missing JOIN known USING (name_kind)
    WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY name_kind, missing.name_key ORDER BY edit_distance, suggestion) = 1
)
SELECT * FROM missing LEFT JOIN nearest USING (name_kind, name_key)
