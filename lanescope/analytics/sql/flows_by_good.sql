-- Every clean flow once per mapped good whose codes cover its product, listed or not.
-- uses: screened_flows, mapped_codes
WITH products AS (
    SELECT DISTINCT k, good_norm
    FROM (SELECT DISTINCT k FROM screened_flows) JOIN mapped_codes ON starts_with(k, hs_code)
)
SELECT * FROM screened_flows JOIN products USING (k)
