-- uses: accepted_rows
SELECT * FROM raw_ticks
UNION ALL
SELECT * FROM accepted_rows
WHERE CAST(substr(_source_file, 4, 10) AS DATE) NOT IN (SELECT DISTINCT dt FROM landing_lines ORDER BY dt DESC LIMIT 3)
