-- uses: mapped_codes
SELECT good_norm, list(hs_code ORDER BY hs_code) AS hs_codes FROM mapped_codes GROUP BY good_norm
