-- uses: bars
SELECT symbol, trade_date, close_price FROM bars
