-- uses: daily_prices
SELECT symbol, trade_date, close_price, close_price_7d_avg FROM daily_prices
