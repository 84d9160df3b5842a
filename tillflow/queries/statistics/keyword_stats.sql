-- uses: searched_words
SELECT keyword, count(*) AS ct, 'SEARCH' AS source,
       window_start::VARCHAR AS stt, (window_start + INTERVAL 10 SECOND)::VARCHAR AS edt,
       min(ts) AS ts
FROM searched_words
GROUP BY ALL
