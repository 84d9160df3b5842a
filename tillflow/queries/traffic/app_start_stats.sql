-- uses: log_lines
SELECT dt, vc, start_entry, count(*) AS start_ct, count(DISTINCT mid) AS device_ct,
       avg(loading_ms) AS avg_loading_ms, max(loading_ms) AS max_loading_ms, count(ad_id) AS ad_ct,
       count(ad_id) FILTER (skip_ms > 0) AS skipped_ct
FROM (SELECT dt, mid, doc ->> '$.common.vc' AS vc, doc ->> '$.start.entry' AS start_entry,
             TRY_CAST(regexp_extract(doc ->> '$.start.loading_time', '^-?\d{1,18}$')
                      AS BIGINT) AS loading_ms,
             TRY_CAST(regexp_extract(doc ->> '$.start.open_ad_id', '^-?\d{1,18}$')
                      AS BIGINT) AS ad_id,
             TRY_CAST(regexp_extract(doc ->> '$.start.open_ad_skip_ms', '^-?\d{1,18}$')
                      AS BIGINT) AS skip_ms
      FROM log_lines
      WHERE verdict = 'start')
GROUP BY ALL
