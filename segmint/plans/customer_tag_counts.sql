-- Daily tag snapshot as one row per customer and tag with a count (DuckDB dialect).
SELECT exec_date, cust_uuid, tag_name, count(*) AS occurrences
FROM (SELECT exec_date, cust_uuid, unnest(tags) AS tag_name FROM (
-- include: customer_tags
)) GROUP BY ALL
