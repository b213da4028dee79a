-- Changed cells and changed groups of the 2024-03-11 09:55 UTC upload (DuckDB dialect).
SELECT count(*) AS changed_cells, count(DISTINCT group_uuid) AS changed_groups
FROM (
-- include: _upload_cells
)
