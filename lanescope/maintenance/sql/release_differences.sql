-- uses: delivered_flows, keyed_flows
WITH new AS (SELECT t, i, j, k, true AS is_new, sum(v) AS v, sum(q) AS q FROM delivered_flows GROUP BY ALL),
old AS (
    SELECT t, i, j, k, true AS is_old, sum(v) AS v, sum(q) AS q FROM keyed_flows SEMI JOIN new USING (t, i) GROUP BY ALL
)
SELECT t, i, j, k,
       CASE WHEN is_old IS NULL THEN 'added' WHEN is_new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       old.v::DECIMAL(28, 3) AS old_v, old.q::DECIMAL(28, 3) AS old_q,
       new.v::DECIMAL(28, 3) AS new_v, new.q::DECIMAL(28, 3) AS new_q
FROM old FULL JOIN new USING (t, i, j, k)
WHERE is_old IS NULL OR is_new IS NULL OR old.v IS DISTINCT FROM new.v OR old.q IS DISTINCT FROM new.q
