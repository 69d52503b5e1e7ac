-- uses: bars
SELECT symbol, trade_date, open_price, nullif(open_price, 0) AS return_base FROM bars
