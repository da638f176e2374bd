-- uses: known_at_latest AS known, forecast
SELECT s.*, yearweek, qty, profile_qty FROM forecast WHERE horizon <= 0
