-- uses: accepted_rows
SELECT *, 'raw' AS origin FROM raw_ticks UNION ALL SELECT *, 'landing' FROM accepted_rows
