-- uses: sales
WITH volumes AS (
    SELECT s, iso_year, sum(qty) AS volume FROM sales WHERE iso_week <= 52 GROUP BY ALL
), ranked AS (
    SELECT
        *,
        rank() OVER falling AS volume_rank,
        sum(greatest(volume, 0)) OVER falling AS so_far,
        coalesce(sum(greatest(volume, 0)) OVER (falling RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0) AS ahead,
        sum(greatest(volume, 0)) OVER (PARTITION BY s.product_seg2, iso_year) AS total
    FROM volumes
    WINDOW falling AS (PARTITION BY s.product_seg2, iso_year ORDER BY volume DESC)
)
SELECT
    s.*,
    iso_year,
    volume,
    volume_rank,
    CASE WHEN volume > 0 THEN volume / total END AS share,
    CASE WHEN volume > 0 THEN so_far / total END AS cumulative_share,
    CASE WHEN volume <= 0 THEN 'C' WHEN 5 * ahead < 4 * total THEN 'A' WHEN 20 * ahead < 19 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
