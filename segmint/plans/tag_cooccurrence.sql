-- Customers of 2024-03-15 holding each pair of tags together (DuckDB dialect).
WITH snapshot AS (
-- include: customer_tags
),
held AS (
    SELECT DISTINCT exec_date, cust_uuid, unnest(tags) AS tag
    FROM snapshot WHERE exec_date = '20240315'
)
SELECT a.exec_date, a.tag AS tag_a, b.tag AS tag_b, count(*) AS customers
FROM held a JOIN held b
  ON a.exec_date = b.exec_date AND a.cust_uuid IS NOT DISTINCT FROM b.cust_uuid AND a.tag < b.tag
GROUP BY ALL
