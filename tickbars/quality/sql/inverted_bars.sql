-- uses: bars
SELECT symbol, trade_date, high_price, low_price, tick_count FROM bars WHERE high_price < low_price
