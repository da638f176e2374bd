-- uses: totals
WITH series AS (
    SELECT s, count(*) AS weeks, count(sold) AS selling, sum(sold) AS total, sum(sold * sold) AS squares
    FROM (SELECT s, CASE WHEN qty > 0 THEN qty END AS sold FROM totals)
    GROUP BY s
)
SELECT
    s.*,
    weeks::INT AS week_count,
    selling::INT AS selling_weeks,
    weeks / nullif(selling, 0) AS mean_interval,
    (selling * squares - total * total) / (total * total) AS cv2,
    CASE
        WHEN selling = 0 THEN 'no_sales'
        WHEN mean_interval >= 1.32 AND cv2 >= 0.49 THEN 'lumpy'
        WHEN mean_interval >= 1.32 THEN 'intermittent'
        WHEN cv2 >= 0.49 THEN 'erratic'
        ELSE 'smooth'
    END AS demand_class
FROM series
