-- uses: bars
SELECT symbol, trade_date, low_price FROM bars
