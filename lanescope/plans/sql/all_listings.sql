-- Every row of the list in force (edition_year null) and of all editions, with its keys and its origin.
-- uses: country_aliases
WITH keyed AS (
    SELECT *,
           coalesce(trim(regexp_replace(lower(country), '[^a-z0-9]+', ' ', 'g')), '') AS country_norm,
           trim(regexp_replace(lower(good), '[^a-z0-9]+', ' ', 'g')) AS good_norm,
           coalesce(forced_labor = 'X' OR forced_child_labor = 'X', false) AS flagged
    FROM (SELECT * FROM risk_editions UNION ALL BY NAME SELECT * FROM risk_list)
)
SELECT keyed.*, iso3 AS origin_iso3
FROM keyed LEFT JOIN country_aliases ON name_key = country_norm
