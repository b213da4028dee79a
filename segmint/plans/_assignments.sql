-- Best group per tagged customer and feed date (DuckDB dialect): most
-- distinct shared trimmed tags, ties to the lowest group id, '' when none.
WITH feed_scores AS (
-- include: feed_scores
),
scores_long AS (
    UNPIVOT feed_scores ON COLUMNS(* EXCLUDE (exec_date, cust_uuid))
    INTO NAME tag_name VALUE value
),
passing AS (
    SELECT l.exec_date, l.cust_uuid, l.tag_name
    FROM scores_long l JOIN tag_rules r ON l.tag_name = r.tag_name
    WHERE r.enabled AND r.threshold IS NOT NULL AND l.value >= r.threshold
),
customers AS (SELECT DISTINCT exec_date, cust_uuid FROM passing),
cust_tags AS (
    SELECT DISTINCT exec_date, cust_uuid,
        regexp_replace(tag_name, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS tag
    FROM passing
),
catalog_rows AS (SELECT row_number() OVER () AS rid, group_uuid, tags FROM group_catalog),
group_tags AS (
    SELECT DISTINCT rid, group_uuid, tag FROM (
        SELECT rid, group_uuid,
            regexp_replace(unnest(tags), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS tag
        FROM catalog_rows
    ) WHERE tag IS NOT NULL AND tag <> ''
),
per_row AS (
    SELECT c.exec_date, c.cust_uuid, g.rid, g.group_uuid, count(*) AS overlap
    FROM cust_tags c JOIN group_tags g ON c.tag = g.tag
    WHERE c.tag <> ''
    GROUP BY ALL
),
best_overlaps AS (
    SELECT exec_date, cust_uuid, group_uuid, max(overlap) AS overlap FROM per_row GROUP BY ALL
),
ranked AS (
    SELECT c.exec_date, c.cust_uuid, o.group_uuid, coalesce(o.overlap, 0) AS overlap,
        row_number() OVER (
            PARTITION BY c.exec_date, c.cust_uuid
            ORDER BY coalesce(o.overlap, 0) DESC, o.group_uuid ASC NULLS LAST
        ) AS rn
    FROM customers c LEFT JOIN best_overlaps o
      ON c.exec_date = o.exec_date AND c.cust_uuid IS NOT DISTINCT FROM o.cust_uuid
)
SELECT exec_date, cust_uuid,
    CASE WHEN overlap > 0 THEN group_uuid ELSE '' END AS group_uuid,
    CAST(overlap AS BIGINT) AS overlap
FROM ranked
WHERE rn = 1 AND EXISTS (SELECT 1 FROM group_catalog)
