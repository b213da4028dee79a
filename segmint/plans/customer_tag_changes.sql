-- Tags each customer gained or lost between consecutive feed dates (DuckDB dialect).
WITH snapshot AS (
-- include: customer_tags
),
dates AS (SELECT DISTINCT feed_date AS d FROM customer_feed),
steps AS (SELECT d AS from_date, lead(d) OVER (ORDER BY d) AS to_date FROM dates),
sets AS (SELECT exec_date, cust_uuid, list_distinct(tags) AS s FROM snapshot WHERE cust_uuid IS NOT NULL),
pairs AS (
    SELECT st.from_date, st.to_date, c.cust_uuid FROM steps st
    JOIN (SELECT DISTINCT exec_date, cust_uuid FROM sets) c
      ON c.exec_date = st.from_date OR c.exec_date = st.to_date
    WHERE st.to_date IS NOT NULL
    GROUP BY ALL
),
cmp AS (
    SELECT p.cust_uuid, p.from_date, p.to_date,
        coalesce(a.s, []::VARCHAR[]) AS before, coalesce(b.s, []::VARCHAR[]) AS after
    FROM pairs p
    LEFT JOIN sets a ON a.cust_uuid = p.cust_uuid AND a.exec_date = p.from_date
    LEFT JOIN sets b ON b.cust_uuid = p.cust_uuid AND b.exec_date = p.to_date
)
SELECT cust_uuid, from_date, to_date,
    list_sort(list_filter(after, lambda x: NOT list_contains(before, x))) AS added,
    list_sort(list_filter(before, lambda x: NOT list_contains(after, x))) AS removed
FROM cmp
WHERE len(list_filter(after, lambda x: NOT list_contains(before, x))) > 0
   OR len(list_filter(before, lambda x: NOT list_contains(after, x))) > 0
