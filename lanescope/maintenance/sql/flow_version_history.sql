-- uses: usable_revisions
SELECT revision_id, t, i, j, k, v, q,
       published_at AS valid_from,
       lead(published_at) OVER history AS valid_to,
       count(*) FILTER (change_kind = 'upsert') OVER history AS version_no
FROM usable_revisions
WINDOW history AS (PARTITION BY t, i, j, k ORDER BY published_at, revision_id)
QUALIFY change_kind = 'upsert'
