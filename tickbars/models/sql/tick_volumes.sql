-- uses: clean_rows
SELECT symbol, tick_at, volume FROM clean_rows
