-- uses: replayed_rows
SELECT * FROM raw_ticks UNION ALL SELECT * FROM replayed_rows
