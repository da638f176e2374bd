-- uses: known_after_feed AS known, forecast
SELECT s.*, yearweek, fcst, profile_qty, fcst_time_series FROM forecast WHERE horizon > 0
