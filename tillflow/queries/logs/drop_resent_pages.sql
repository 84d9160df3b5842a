SELECT min(seq) AS seq, mid, ts, page_id, count(*) AS copy_ct
FROM page_log
GROUP BY mid, uid, ar, ch, vc, is_new, ba, md, os, page_id, last_page_id, item, item_type,
         during_time, displays, ts
