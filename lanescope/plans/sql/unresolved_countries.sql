-- uses: resolve_countries
SELECT country, count(*) AS flagged_rows FROM resolve_countries WHERE country_iso3 IS NULL GROUP BY country
