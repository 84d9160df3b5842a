-- One pattern tries the known words, longest first, and any stretch of other scripts.
-- uses: searched_words
WITH vocabulary AS (
    SELECT DISTINCT unnest(regexp_extract_all(sku_name, '\p{Han}{2,}')) AS word FROM sku_info
), cutter AS (
    SELECT concat_ws('|', string_agg(word, '|' ORDER BY length(word) DESC), '\P{Han}+') AS pattern
    FROM vocabulary
), words AS (
    SELECT ts, window_start,
           unnest(string_split(regexp_replace(keyword, (SELECT pattern FROM cutter), ' \0 ', 'g'), ' ')) AS word
    FROM searched_words
)
SELECT word AS keyword, count(*) AS ct, 'SEARCH' AS source,
       window_start::VARCHAR AS stt, (window_start + INTERVAL 10 SECOND)::VARCHAR AS edt,
       min(ts) AS ts
FROM words
WHERE word <> ''
GROUP BY ALL
