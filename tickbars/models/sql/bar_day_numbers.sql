-- uses: bars
SELECT symbol, trade_date, (trade_date - DATE '1970-01-01')::INT AS epoch_day FROM bars
