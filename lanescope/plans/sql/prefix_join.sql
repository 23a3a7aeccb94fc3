-- uses: matches
SELECT * EXCLUDE to_member FROM matches WHERE t = 2024
