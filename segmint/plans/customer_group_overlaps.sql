-- Shared tags of every (customer, group) pair of 2024-03-15 sharing a tag (DuckDB dialect).
SELECT * FROM (
-- include: _overlaps
) WHERE exec_date = '20240315'
