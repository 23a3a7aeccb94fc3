-- uses: watchlist_rules, screened_flows
WITH sources AS (
    SELECT exporter_iso3, k, count(*) AS flows, sum(value_usd) AS usd, sum(weight_metric_tons) AS tons
    FROM screened_flows
    WHERE t = 2024 AND to_member
    GROUP BY ALL
),
hits AS (SELECT * FROM sources JOIN watchlist_rules ON origin_iso3 = exporter_iso3 AND starts_with(k, hs_code))
SELECT w.watchlist_id,
       (SELECT count(*) FROM watchlist_rules r WHERE r.watchlist_id = w.watchlist_id) AS rule_count,
       (SELECT count(DISTINCT (origin_iso3, hs_code)) FROM hits h WHERE h.watchlist_id = w.watchlist_id)
           AS matched_rules,
       coalesce(sum(flows), 0)::BIGINT AS flow_count,
       coalesce(sum(usd), 0)::BIGINT AS value_usd,
       coalesce(sum(tons), 0)::DECIMAL(28, 3) AS weight_metric_tons
FROM (SELECT DISTINCT watchlist_id FROM watch_rules) w
LEFT JOIN (SELECT DISTINCT * EXCLUDE hs_code FROM hits) USING (watchlist_id)
GROUP BY w.watchlist_id
