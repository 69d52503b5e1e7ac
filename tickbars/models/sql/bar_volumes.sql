-- uses: bars
SELECT symbol, trade_date, total_volume FROM bars
