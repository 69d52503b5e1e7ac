-- uses: clean_rows
SELECT symbol, tick_at FROM clean_rows
