-- The raw flows that have a flow key, with the code key as k.
SELECT t, i, j, left(regexp_replace(k, '[^0-9]', '', 'g'), 6) AS k, v, q
FROM trade_flows
WHERE t IS NOT NULL AND i IS NOT NULL AND j IS NOT NULL AND regexp_matches(k, '[0-9]')
