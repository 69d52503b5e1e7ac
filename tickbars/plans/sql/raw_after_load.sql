-- uses: accepted_rows
SELECT * FROM raw_ticks UNION ALL SELECT * FROM accepted_rows
