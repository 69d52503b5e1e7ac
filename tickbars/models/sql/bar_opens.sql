-- uses: bars
SELECT symbol, trade_date, open_price FROM bars
