-- Customers holding each tag, and its occurrences, per feed date (DuckDB dialect).
WITH snapshot AS (
-- include: customer_tags
),
held AS (SELECT exec_date, cust_uuid, unnest(tags) AS tag_name FROM snapshot),
per_customer AS (SELECT exec_date, cust_uuid, tag_name, count(*) AS n FROM held GROUP BY ALL)
SELECT exec_date, tag_name, count(*) AS customers, CAST(sum(n) AS BIGINT) AS occurrences
FROM per_customer GROUP BY ALL
