-- Assigned customers of 2024-03-15 carrying an opt-out or blacklist tag (DuckDB dialect).
WITH a AS (
-- include: _assignments
),
snapshot AS (
-- include: customer_tags
)
SELECT a.exec_date, a.cust_uuid, a.group_uuid,
    list_sort(list_distinct(list_filter(s.tags, lambda x: x IN ('I_DONTMKT', 'I_MKTBLACKLIST')))) AS flags
FROM a JOIN snapshot s ON a.exec_date = s.exec_date AND a.cust_uuid IS NOT DISTINCT FROM s.cust_uuid
WHERE a.exec_date = '20240315' AND a.group_uuid <> ''
  AND len(list_filter(s.tags, lambda x: x IN ('I_DONTMKT', 'I_MKTBLACKLIST'))) > 0
