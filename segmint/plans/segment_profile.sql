-- Tags of each segment's members against those of all customers, 2024-03-15 (DuckDB dialect).
WITH a AS (SELECT * FROM (
-- include: _assignments
) WHERE exec_date = '20240315'),
held AS (SELECT DISTINCT cust_uuid, unnest(tags) AS tag_name FROM (
-- include: customer_tags
) WHERE exec_date = '20240315'),
joined AS (SELECT a.group_uuid, held.tag_name FROM a JOIN held ON a.cust_uuid IS NOT DISTINCT FROM held.cust_uuid),
members AS (SELECT group_uuid, count(*) AS n FROM a GROUP BY ALL),
overall AS (SELECT tag_name, count(*) / (SELECT count(*) FROM a) AS overall_share FROM held GROUP BY ALL)
SELECT '20240315' AS exec_date, j.group_uuid, j.tag_name, count(*) AS holders, count(*) / any_value(m.n) AS share,
    any_value(o.overall_share) AS overall_share, count(*) / any_value(m.n) / any_value(o.overall_share) AS lift
FROM joined j JOIN members m ON j.group_uuid IS NOT DISTINCT FROM m.group_uuid JOIN overall o USING (tag_name)
GROUP BY j.group_uuid, j.tag_name
