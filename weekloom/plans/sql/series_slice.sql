-- uses: sales AS history, filled, slices
SELECT slice_id, s.*, yearweek, iso_year, iso_week, qty
FROM filled JOIN slices ON a IS NOT DISTINCT FROM chosen
WHERE coalesce(yearweek >= from_yearweek, true)
    AND coalesce(yearweek <= to_yearweek, true)
    AND coalesce(iso_week <= max_week, true)
