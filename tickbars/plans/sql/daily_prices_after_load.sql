-- uses: raw=raw_after_load, daily_prices
SELECT * FROM daily_prices
