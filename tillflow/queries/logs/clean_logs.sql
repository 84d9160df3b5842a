-- uses: log_lines
WITH page_lines AS (
    SELECT *, doc ->> '$.page.page_id' AS page_id FROM log_lines WHERE verdict IN ('page', 'no_page')
)
SELECT seq, pos, log_kind, mid, is_new, ts, page_id, item, item_type, payload
FROM (
    SELECT seq, 0 AS pos, 'dirty' AS log_kind, payload FROM log_lines WHERE NOT is_clean
    UNION ALL BY NAME
    SELECT seq, 0 AS pos, 'start' AS log_kind, mid, is_new, ts FROM log_lines WHERE verdict = 'start'
    UNION ALL BY NAME
    SELECT seq, 0 AS pos, 'page' AS log_kind, mid, is_new, ts, page_id,
           doc ->> '$.page.item' AS item, doc ->> '$.page.item_type' AS item_type
    FROM page_lines
    UNION ALL BY NAME
    SELECT seq, pos::INT AS pos, 'display' AS log_kind, page_id,
           shown ->> 'item' AS item, shown ->> 'item_type' AS item_type
    FROM (SELECT seq, page_id, unnest(doc -> '$.displays[*]') AS shown,
                 generate_subscripts(json_extract(doc, '$.displays[*]'), 1) AS pos
          FROM page_lines)
)
