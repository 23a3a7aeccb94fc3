-- The flagged rows of the list in force.
-- uses: all_listings
SELECT * FROM all_listings WHERE edition_year IS NULL AND flagged
