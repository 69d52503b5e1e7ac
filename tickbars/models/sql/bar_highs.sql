-- uses: bars
SELECT symbol, trade_date, high_price FROM bars
