-- uses: searched_words
WITH daily AS (
    SELECT dt, keyword, count(*) AS ct, count(DISTINCT mid) AS device_ct
    FROM searched_words
    GROUP BY ALL
)
SELECT d.dt, (row_number() OVER (PARTITION BY d.dt ORDER BY d.ct DESC, d.keyword))::INT AS rank_no,
       d.keyword, d.ct, d.device_ct, coalesce(p.ct, 0) AS previous_ct
FROM daily d
LEFT JOIN daily p ON p.keyword = d.keyword AND p.dt::DATE = d.dt::DATE - 1
QUALIFY rank_no <= 10
