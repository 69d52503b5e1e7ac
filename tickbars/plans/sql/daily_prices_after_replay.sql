-- uses: raw=raw_after_replay, daily_prices
SELECT * FROM daily_prices
