-- uses: staged_ticks
SELECT * FROM staged_ticks WHERE close_price <= 0
