-- uses: raw=raw_after_withdrawal, daily_prices
SELECT * FROM daily_prices
