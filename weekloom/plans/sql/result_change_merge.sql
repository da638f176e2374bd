-- uses: edited_records
SELECT * FROM edited_records
