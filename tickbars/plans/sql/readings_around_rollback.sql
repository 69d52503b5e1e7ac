-- apart: daily_prices_after_load, daily_prices
SELECT 'rebuilt' AS reading, * FROM daily_prices_after_load
UNION ALL SELECT 'rolled_back', * FROM daily_prices
