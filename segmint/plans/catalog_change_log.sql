-- Cells the 2024-03-11 09:55 UTC upload changes, with its uploader and the run stamp (DuckDB dialect).
WITH creator AS (
    SELECT principal FROM (
-- include: attribute_uploads
    ) WHERE bucket = 'seg-group-bkt'
      AND object_name = (SELECT any_value(upload_name) FROM group_uploads
                         WHERE upload_time = TIMESTAMPTZ '2024-03-11 09:55:00+00')
)
SELECT '202403180030' AS create_datetime,
    coalesce((SELECT any_value(principal) FROM creator), 'Unknown user') AS executor,
    group_uuid, column_name, previous_value, new_value
FROM (
-- include: _upload_cells
)
