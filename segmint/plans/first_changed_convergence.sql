-- Runs of first-changed refreshes each group needs: its number of changed columns (DuckDB dialect).
SELECT group_uuid, count(*) AS runs FROM (
-- include: _upload_cells
) GROUP BY group_uuid
