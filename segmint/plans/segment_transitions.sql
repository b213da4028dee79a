-- Customers moving between groups from each feed date to the next (DuckDB dialect).
WITH a AS (
-- include: _assignments
),
dates AS (SELECT DISTINCT feed_date AS d FROM customer_feed),
steps AS (SELECT * FROM (SELECT d AS from_date, lead(d) OVER (ORDER BY d) AS to_date FROM dates) WHERE to_date IS NOT NULL)
SELECT from_date, to_date, from_group, to_group, count(*) AS customers FROM (
    SELECT DISTINCT s.from_date, s.to_date, c.cust_uuid, f.group_uuid AS from_group, t.group_uuid AS to_group
    FROM steps s
    JOIN (SELECT DISTINCT exec_date, cust_uuid FROM a WHERE cust_uuid IS NOT NULL) c
      ON c.exec_date IN (s.from_date, s.to_date)
    LEFT JOIN a f ON f.exec_date = s.from_date AND f.cust_uuid = c.cust_uuid
    LEFT JOIN a t ON t.exec_date = s.to_date AND t.cust_uuid = c.cust_uuid
) GROUP BY ALL
