-- uses: dated_pages
WITH RECURSIVE clicks AS (
    SELECT clicked_sku AS sku_id, lead(clicked_sku) OVER w AS target, lead(ts) OVER w - ts AS pause_ms
    FROM dated_pages
    WHERE clicked_sku IS NOT NULL
    WINDOW w AS (PARTITION BY mid ORDER BY ts, seq)
), edges AS (
    SELECT sku_id, target, count(*) / sum(count(*)) OVER (PARTITION BY sku_id) AS share
    FROM clicks
    WHERE target <> sku_id AND pause_ms < 1800000
    GROUP BY sku_id, target
), products AS (
    SELECT sku_id, count(*) AS click_ct, count(*) OVER () AS n FROM clicks GROUP BY sku_id
), scores AS (
    SELECT 0 AS step, sku_id, click_ct, 1 / n AS score FROM products
    UNION ALL
    SELECT done + 1, p.sku_id, p.click_ct, 0.15 / n + 0.85 * (coalesce(inflow, 0) + stranded / n)
    FROM products p
    JOIN (SELECT max(step) AS done,
                 coalesce(sum(score) FILTER (sku_id NOT IN (SELECT sku_id FROM edges)), 0) AS stranded
          FROM scores) ON done < 20
    LEFT JOIN (SELECT target, sum(score * share) AS inflow
               FROM scores
               JOIN edges USING (sku_id)
               GROUP BY target) ON target = p.sku_id
)
SELECT sku_id, click_ct, score FROM scores WHERE step = 20
