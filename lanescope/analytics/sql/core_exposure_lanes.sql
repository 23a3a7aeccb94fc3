-- uses: lanes
SELECT exporter_iso3, importer_iso3, k, value_usd,
       row_number() OVER ranking AS row_no,
       (sum(value_usd) OVER ranking)::BIGINT AS running_value_usd,
       sum(value_usd) OVER ranking / sum(value_usd) OVER () AS running_share
FROM lanes
WHERE to_member AND at_risk
WINDOW ranking AS (ORDER BY value_usd DESC, exporter_iso3, importer_iso3, k)
QUALIFY 5 * (sum(value_usd) OVER ranking - value_usd) < 4 * sum(value_usd) OVER ()
