-- uses: dated_pages, impressions
WITH followed AS (
    SELECT seq, lead(CASE WHEN page_id = 'good_detail' AND item_type = 'sku_id' AND NOT is_entry
                          THEN item END) OVER (PARTITION BY mid ORDER BY ts, seq) AS opened
    FROM dated_pages
), judged AS (
    SELECT page_id, shown,
           shown.item = opened AND place = min(place) OVER (PARTITION BY seq, shown.item) AS clicked
    FROM impressions
    JOIN followed USING (seq)
)
SELECT page_id, shown.display_type AS display_type, shown.pos_id AS pos_id, count(*) AS display_ct,
       count(*) FILTER (clicked) AS click_ct, click_ct / display_ct AS click_rate
FROM judged
GROUP BY 1, 2, 3
