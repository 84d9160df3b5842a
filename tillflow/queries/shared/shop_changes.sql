-- The shop database's changes, once each, with their images as sorted lists of non-null fields.
WITH images AS (
    SELECT seq, op, epoch_us(commit_time) AS commit_us, string_split(topic, '.')[3] AS table_name,
           CASE op WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update'
                   WHEN 'd' THEN 'delete' ELSE 'read' END AS change_type,
           CASE WHEN json_type(TRY_CAST(before_json AS JSON)) = 'OBJECT'
                THEN TRY_CAST(before_json AS JSON) END AS old_doc,
           CASE WHEN json_type(TRY_CAST(after_json AS JSON)) = 'OBJECT'
                THEN TRY_CAST(after_json AS JSON) END AS new_doc
    FROM (SELECT DISTINCT * FROM db_changes)
    WHERE string_split(topic, '.')[2] = 'shop' AND op IN ('c', 'u', 'd', 'r')
)
SELECT *, commit_us >= epoch_us(TIMESTAMP '2024-02-21 16:00:00') AS follows_snapshot,
       CASE op WHEN 'd' THEN old_doc ELSE new_doc END AS row_doc,
       TRY_CAST(regexp_extract(row_doc ->> 'id', '^-?\d{1,18}$') AS BIGINT) AS id,
       list_sort([{'name': k, 'text': old_doc ->> k} FOR k IN coalesce(json_keys(old_doc), [])
                  IF (old_doc ->> k) IS NOT NULL]) AS old_fields,
       list_sort([{'name': k, 'text': new_doc ->> k} FOR k IN coalesce(json_keys(new_doc), [])
                  IF (new_doc ->> k) IS NOT NULL]) AS new_fields
FROM images
WHERE table_name IS NOT NULL
