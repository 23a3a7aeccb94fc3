WITH offers AS (
    SELECT trim(regexp_replace(lower(name), '[^a-z0-9]+', ' ', 'g')) AS name_key, country_iso3, country_code
    FROM countries, unnest([country_name, country_iso2, country_iso3]) AS names(name)
),
offered AS (
    SELECT name_key, arg_max(country_iso3, country_code) AS iso3, count(DISTINCT country_iso3) AS candidates
    FROM offers
    WHERE name_key <> ''
    GROUP BY name_key
)
SELECT name_key,
       coalesce(o.iso3, offered.iso3) AS iso3,
       o.iso3 IS NOT NULL AS is_override,
       coalesce(candidates, 0) AS candidate_count
FROM offered FULL JOIN alias_overrides o USING (name_key)
