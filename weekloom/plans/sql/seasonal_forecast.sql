-- uses: known_at_latest AS known, forecast
SELECT s.*, yearweek, iso_year, iso_week, qty, fcst, profile_qty, fcst_time_series FROM forecast
