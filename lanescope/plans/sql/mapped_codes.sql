-- The distinct pairs of name key and code key in the tariff mapping, with the fewest digits each was written with.
SELECT trim(regexp_replace(lower(good), '[^a-z0-9]+', ' ', 'g')) AS good_norm,
       left(digits, 6) AS hs_code,
       min(length(digits)) AS fewest_digits
FROM (SELECT good, regexp_replace(hts_code_us, '[^0-9]', '', 'g') AS digits FROM good_codes)
WHERE good IS NOT NULL AND digits <> ''
GROUP BY ALL
