-- uses: known_at_backtest AS known, scored_forecast
SELECT s.*, yearweek, horizon, fcst, fcst_time_series, actual_qty FROM scored_forecast WHERE run = 'replay'
