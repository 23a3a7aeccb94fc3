-- uses: usable_revisions
SELECT DISTINCT revision_id, r.published_at,
       CASE
           WHEN r.change_kind NOT IN ('upsert', 'delete') THEN 'bad_kind'
           WHEN is_late IS NULL THEN 'bad_key'
           WHEN is_late THEN 'late'
           ELSE 'on_time'
       END AS status
FROM flow_revisions r LEFT JOIN usable_revisions USING (revision_id)
