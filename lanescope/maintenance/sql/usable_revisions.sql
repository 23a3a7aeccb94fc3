-- Each upsert or delete with a flow key once, with the code key as k.
SELECT DISTINCT * REPLACE (left(regexp_replace(k, '[^0-9]', '', 'g'), 6) AS k),
       epoch_us(received_at) - epoch_us(published_at) > 24 * 3600 * 1000000::BIGINT AS is_late
FROM flow_revisions
WHERE change_kind IN ('upsert', 'delete')
  AND t IS NOT NULL AND i IS NOT NULL AND j IS NOT NULL AND regexp_matches(k, '[0-9]')
