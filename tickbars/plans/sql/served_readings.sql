-- apart: daily_prices_after_load, daily_prices
SELECT 'initial' AS reading, * FROM daily_prices
UNION ALL SELECT 'interrupted', * FROM daily_prices
UNION ALL SELECT 'rebuilt', * FROM daily_prices_after_load
