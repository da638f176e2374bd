-- uses: known_at_latest AS known, forecast
WITH levelled AS (
    SELECT a, unnest([1, 2, 3]) AS level, unnest([
        [a.product_seg2, a.region_seg1, a.region_seg2, a.region_seg3], [a.product_seg2, a.region_seg1], [a.product_seg2]
    ]) AS pool
    FROM (SELECT DISTINCT a FROM known)
), profile AS (
    SELECT pool, iso_week, avg(qty) AS qty_mean
    FROM known_filled JOIN levelled ON levelled.a IS NOT DISTINCT FROM known_filled.a
    GROUP BY ALL
), tried AS (
    SELECT
        f.*,
        level,
        bool_and(coalesce(qty_mean > 0, false)) OVER attempt AS suits,
        fcst * qty_mean / nullif(avg(qty_mean) FILTER (horizon <= 0) OVER attempt, 0) AS scaled
    FROM forecast AS f
    JOIN levelled ON levelled.a IS NOT DISTINCT FROM f.a
    LEFT JOIN profile ON profile.pool IS NOT DISTINCT FROM levelled.pool AND profile.iso_week = least(f.iso_week, 52)
    WINDOW attempt AS (PARTITION BY s, level)
)
SELECT
    s.*,
    yearweek,
    fcst,
    coalesce(['assortment', 'country', 'product_group'][min(level) FILTER (suits)], 'none') AS profile_level,
    coalesce(arg_min(scaled, level) FILTER (suits), fcst) AS scaled_fcst
FROM tried
WHERE horizon > 0
GROUP BY s, yearweek, fcst
