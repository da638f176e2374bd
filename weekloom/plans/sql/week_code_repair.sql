-- uses: week_codes
SELECT * FROM week_codes
