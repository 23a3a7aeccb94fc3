-- uses: sum_exposure, mapped_codes
WITH summed AS (
    SELECT good,
           CASE
               WHEN fewest_digits <= 3 THEN 'chapter'
               WHEN fewest_digits <= 5 THEN 'heading'
               WHEN fewest_digits = 6 THEN 'exact'
               ELSE 'widened'
           END AS breadth,
           count(DISTINCT e.hs_code) AS code_count,
           sum(value_usd)::BIGINT AS value_usd
    FROM sum_exposure e
    JOIN mapped_codes m
      ON m.hs_code = e.hs_code AND good_norm = trim(regexp_replace(lower(good), '[^a-z0-9]+', ' ', 'g'))
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(value_usd) OVER whole > 0 THEN value_usd / sum(value_usd) OVER whole END AS share_of_good
FROM summed
WINDOW whole AS (PARTITION BY good)
