-- uses: bars
SELECT symbol, trade_date FROM bars
