-- uses: good_claims
WITH RECURSIVE links AS (
    SELECT DISTINCT a.good, b.good AS other FROM good_claims a JOIN good_claims b USING (flow_no) WHERE a.t = 2024
),
reach AS (
    SELECT good, other FROM links
    UNION SELECT reach.good, links.other FROM reach JOIN links ON links.good = reach.other
),
families AS (SELECT good, min(other) AS family, count(*) AS family_size FROM reach GROUP BY good),
family_flows AS (
    SELECT DISTINCT family, flow_no, value_usd FROM good_claims JOIN families USING (good) WHERE t = 2024
)
SELECT good, family, family_size, coalesce(sum(value_usd), 0)::BIGINT AS family_value_usd
FROM families JOIN family_flows USING (family)
GROUP BY ALL
