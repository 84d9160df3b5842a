-- uses: dated_pages
SELECT dt, from_page, page_id AS to_page, count(*) AS move_ct, count(DISTINCT mid) AS device_ct,
       count(*) / sum(count(*)) OVER (PARTITION BY dt, from_page) AS from_share,
       avg(during_time) AS avg_during_ms
FROM (SELECT *, nullif(last_page_id, '') AS from_page FROM dated_pages)
GROUP BY dt, from_page, page_id
