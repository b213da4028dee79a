-- The text-model prompt of every catalog row (DuckDB dialect).
SELECT group_uuid,
    coalesce(array_to_string(list_slice(tags, 1, 10), ','), '') AS head_tags,
    '使用以下資訊生成文本：' || chr(10) || '標籤: ' || coalesce(array_to_string(list_slice(tags, 1, 10), ','), '')
        || chr(10) || '合規要求: ' || coalesce(compliance, '') || chr(10) || '題目: ' || coalesce(prompt, '') AS prompt_text
FROM group_catalog
