-- uses: usable_revisions
WITH pauses AS (
    SELECT *, epoch_us(published_at) - epoch_us(lag(published_at) OVER (PARTITION BY i ORDER BY published_at)) AS pause
    FROM usable_revisions
    WHERE NOT is_late
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (PARTITION BY i ORDER BY published_at) AS burst
    FROM pauses
)
SELECT i, min(published_at) AS first_published_at, max(published_at) AS last_published_at,
       count(*) AS revision_count, min(t) AS earliest_year, max(t) AS latest_year
FROM numbered
GROUP BY i, burst
