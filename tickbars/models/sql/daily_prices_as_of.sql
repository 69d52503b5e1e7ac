-- uses: raw=raw_at_quarter_start, daily_prices
SELECT * FROM daily_prices
