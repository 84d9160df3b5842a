WITH RECURSIVE logins AS (
    SELECT DISTINCT mid, nullif(uid, '') AS uid FROM page_log
), reached AS (
    SELECT DISTINCT mid, mid AS origin FROM logins
    UNION
    SELECT b.mid, r.origin
    FROM reached r
    JOIN logins a ON a.mid = r.mid
    JOIN logins b ON b.uid = a.uid AND b.mid > r.origin
), members AS (
    SELECT mid, min(origin) AS group_mid FROM reached GROUP BY mid
)
SELECT mid, group_mid, device_ct, user_ct
FROM members
JOIN (SELECT group_mid, count(DISTINCT mid) AS device_ct, count(DISTINCT uid) AS user_ct
      FROM members
      JOIN logins USING (mid)
      GROUP BY group_mid) USING (group_mid)
