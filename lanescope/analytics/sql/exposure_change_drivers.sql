-- uses: screened_flows
WITH yearly AS (
    SELECT t, exporter_iso3, importer_iso3, k, sum(value_usd) AS usd, sum(weight_metric_tons)::DOUBLE AS tons,
           count(*) = count(*) FILTER (weight_metric_tons > 0) AS weighed
    FROM screened_flows
    WHERE to_member AND at_risk AND value_usd > 0
    GROUP BY t, exporter_iso3, importer_iso3, k
),
compared AS (
    SELECT importer_iso3, old.usd AS old_value, new.usd AS new_value, old.weighed AND new.weighed AS weighed,
           old.usd * (new.tons / old.tons - 1) AS volume
    FROM (SELECT * FROM yearly WHERE t = 2023) old
    FULL JOIN (SELECT * FROM yearly WHERE t = 2024) new USING (exporter_iso3, importer_iso3, k)
)
SELECT importer_iso3,
       sum(coalesce(new_value, 0) - coalesce(old_value, 0))::BIGINT AS change_usd,
       coalesce(sum(new_value) FILTER (old_value IS NULL), 0)::BIGINT AS new_usd,
       coalesce(-sum(old_value) FILTER (new_value IS NULL), 0)::BIGINT AS ended_usd,
       coalesce(sum(volume) FILTER (weighed), 0) AS volume_usd,
       coalesce(sum(new_value - old_value - volume) FILTER (weighed), 0) AS price_usd,
       coalesce(sum(new_value - old_value) FILTER (NOT weighed), 0)::BIGINT AS unsplit_usd
FROM compared
GROUP BY ALL
