-- uses: keyed_flows, usable_revisions
SELECT t, i, j, k, sum(v)::DECIMAL(28, 3) AS v, sum(q)::DECIMAL(28, 3) AS q, NULL::BIGINT AS revision_id
FROM keyed_flows ANTI JOIN usable_revisions USING (t, i, j, k)
GROUP BY t, i, j, k
UNION ALL
SELECT t, i, j, k, v, q, revision_id
FROM usable_revisions
QUALIFY row_number() OVER (PARTITION BY t, i, j, k ORDER BY published_at DESC, revision_id DESC) = 1
    AND change_kind = 'upsert'
