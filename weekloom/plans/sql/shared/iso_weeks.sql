-- The accepted ISO weeks and two years on either side. t numbers all of them; slot numbers weeks 1 to 52 only.
SELECT
    monday,
    yearweek(monday)::INT AS yearweek,
    isoyear(monday)::INT AS iso_year,
    week(monday)::INT AS iso_week,
    t::INT AS t,
    CASE WHEN week(monday) <= 52 THEN isoyear(monday) * 52 + week(monday) END AS slot
FROM (SELECT t, DATE '1900-01-01' + 7 * t::INT AS monday FROM range(-104, 10540) AS numbers(t))
