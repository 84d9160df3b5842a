-- One row per occurrence of a keyword in a search.
-- uses: dated_pages
SELECT mid, ts, dt, window_start,
       unnest(regexp_extract_all(lower(item), '[\pL\pN]+')) AS keyword
FROM dated_pages
WHERE page_id = 'good_list' AND item_type = 'keyword'
