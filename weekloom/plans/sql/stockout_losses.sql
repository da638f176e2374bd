-- uses: sales AS history, filled
WITH weeks AS (
    SELECT s, a, slot, yearweek, iso_week, sum(qty) AS qty, bool_or(NOT is_filled)::INT AS reported
    FROM filled
    GROUP BY ALL
), seasoned AS (
    SELECT *, avg(greatest(qty, 0)) FILTER (reported = 1) OVER (PARTITION BY a, iso_week) AS season FROM weeks
), framed AS (
    SELECT
        *,
        sum(reported) OVER in_order AS stretch,
        sum(reported) OVER series AS reports,
        count(*) OVER series AS week_count,
        count(*) OVER same_week = 1 OR 2 * sum(reported) OVER same_week > count(*) OVER same_week - 1 AS is_unusual
    FROM seasoned
    WINDOW series AS (PARTITION BY s), same_week AS (PARTITION BY s, iso_week), in_order AS (series ORDER BY slot)
), stretches AS (
    SELECT
        s,
        stretch,
        reports,
        week_count,
        min(yearweek) AS from_yearweek,
        count(*)::INT AS weeks_missing,
        (count(*) FILTER (is_unusual))::INT AS weeks_lost,
        avg(season) FILTER (is_unusual) AS lost_season
    FROM framed
    WHERE reported = 0
    GROUP BY s, stretch, reports, week_count
), contexts AS (
    SELECT s, stretch + shift AS around, sum(qty) AS context_qty, sum(season) AS context_season
    FROM framed, range(-4, 4) AS shifts(shift)
    WHERE reported = 1
    GROUP BY s, around
    HAVING count(*) = 8
)
SELECT
    unnest(stretches.s),
    from_yearweek,
    weeks_missing,
    weeks_lost,
    reports * pow(1 - (reports + 1) / (week_count - weeks_missing + 2), weeks_lost) AS expected_stretches,
    weeks_lost * greatest(context_qty, 0) * coalesce(lost_season / nullif(context_season, 0), 1 / 8) AS lost_qty
FROM stretches JOIN contexts ON contexts.s IS NOT DISTINCT FROM stretches.s AND around = stretch
WHERE expected_stretches < 0.01
