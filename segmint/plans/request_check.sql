-- Validation of every model request: first failing test, user and system texts (DuckDB dialect).
WITH r AS (
    SELECT request,
        coalesce(CASE WHEN json_valid(request) THEN json_type(request) = 'OBJECT' END, false) AS is_obj
    FROM copy_requests
),
j AS (
    SELECT request, is_obj,
        CASE WHEN is_obj THEN json_extract(request, '$.contents') END AS contents,
        CASE WHEN is_obj THEN json_extract(request, '$.system_instruction') END AS sys
    FROM r
),
t AS (
    SELECT request, is_obj, contents, sys,
        CASE WHEN json_type(contents) = 'ARRAY' THEN json_array_length(contents) ELSE 0 END AS n_contents,
        CASE WHEN json_type(contents) = 'ARRAY' THEN
            flatten(list_transform(
                list_filter(CAST(contents AS JSON[]), lambda c: json_extract_string(c, '$.role') = 'user'),
                lambda c: list_transform(CAST(coalesce(json_extract(c, '$.parts'), '[]') AS JSON[]),
                                         lambda p: json_extract_string(p, '$.text'))))
        END AS user_texts,
        CASE WHEN sys IS NOT NULL AND json_type(sys) = 'OBJECT' THEN
            list_transform(CAST(coalesce(json_extract(sys, '$.parts'), '[]') AS JSON[]),
                           lambda p: json_extract_string(p, '$.text'))
        END AS sys_texts
    FROM j
)
SELECT request,
    reason IS NULL AS valid, reason,
    CASE WHEN is_obj THEN array_to_string(user_texts, chr(10)) END AS user_text,
    CASE WHEN is_obj AND sys IS NOT NULL THEN array_to_string(sys_texts, chr(10)) END AS system_text
FROM (
    SELECT *,
        CASE WHEN request IS NULL THEN 'null'
             WHEN NOT is_obj THEN 'not_json'
             WHEN n_contents = 0 THEN 'no_contents'
             WHEN NOT coalesce(len(list_filter(user_texts, lambda s: s IS NOT NULL
                  AND length(regexp_replace(s, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) > 0)) > 0, false)
                  THEN 'no_user_text'
        END AS reason
    FROM t
)
