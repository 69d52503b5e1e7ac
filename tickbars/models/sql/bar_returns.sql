-- uses: daily_ohlc
SELECT symbol, trade_date, open_price, close_price, intraday_return_pct FROM daily_ohlc
