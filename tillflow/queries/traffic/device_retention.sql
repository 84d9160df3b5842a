-- uses: dated_pages
WITH active AS (
    SELECT DISTINCT mid, dt, min(dt) OVER (PARTITION BY mid) AS cohort_dt
    FROM dated_pages
    WHERE is_entry
)
SELECT cohort_dt, (dt::DATE - cohort_dt::DATE)::INT AS day_offset, count(*) AS active_ct,
       cohort_ct, count(*) / cohort_ct AS retention
FROM active
JOIN (SELECT cohort_dt, count(DISTINCT mid) AS cohort_ct FROM active GROUP BY 1) USING (cohort_dt)
GROUP BY cohort_dt, dt, cohort_ct
