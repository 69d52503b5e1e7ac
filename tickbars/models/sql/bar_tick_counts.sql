-- uses: bars
SELECT symbol, trade_date, tick_count FROM bars
