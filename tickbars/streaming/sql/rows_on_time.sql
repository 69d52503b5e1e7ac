-- uses: rows_with_lateness
SELECT * FROM rows_with_lateness WHERE NOT is_late
