-- uses: raw=raw_after_load, daily_ohlc
SELECT * FROM daily_ohlc
