-- uses: sales AS history, filled
WITH profiles AS (
    SELECT s.region_seg1, s.product_seg2, iso_week, sum(qty) / count(*) AS mean FROM filled GROUP BY ALL
), shapes AS (
    SELECT *, (mean - avg(mean) OVER profile) / stddev_pop(mean) OVER profile AS shape
    FROM profiles
    WINDOW profile AS (PARTITION BY region_seg1, product_seg2)
    QUALIFY count(*) OVER profile = 52 AND min(mean) OVER profile < max(mean) OVER profile
), peers AS (
    SELECT *, (count(*) OVER others)::INT AS peer_count, avg(shape) OVER others AS peer
    FROM shapes
    WINDOW others AS (
        PARTITION BY product_seg2, iso_week ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
), moved AS (
    SELECT
        own.region_seg1, own.product_seg2, own.peer_count,
        (own.iso_week - other.iso_week + 52) % 52 AS k,
        corr(own.shape, other.peer) AS r
    FROM peers AS own
    JOIN peers AS other ON (own.region_seg1, own.product_seg2) IS NOT DISTINCT FROM (other.region_seg1, other.product_seg2)
    GROUP BY ALL
    HAVING max(other.peer) - min(other.peer) > 1e-9
)
SELECT
    region_seg1, product_seg2, peer_count,
    min(k) FILTER (r >= best - 1e-9) AS offset_weeks,
    max(r) FILTER (k = 0) AS plain_correlation,
    max(r) AS best_correlation
FROM (SELECT *, max(r) OVER (PARTITION BY region_seg1, product_seg2) AS best FROM moved)
GROUP BY ALL
