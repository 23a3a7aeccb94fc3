-- uses: trade_subset, members
SELECT * REPLACE (row_number() OVER (ORDER BY row_no) AS row_no)
FROM trade_subset
WHERE importer_iso3 IN (SELECT iso3 FROM members)
