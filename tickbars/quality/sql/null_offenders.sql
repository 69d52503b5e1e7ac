-- uses: ticks, bars
SELECT 'staging' AS model, 'close_price' AS column_name, symbol, trade_date, tick_at FROM ticks WHERE close_price IS NULL
UNION ALL SELECT 'fact', 'close_price', symbol, trade_date, NULL FROM bars WHERE close_price IS NULL
UNION ALL SELECT 'fact', 'high_price', symbol, trade_date, NULL FROM bars WHERE high_price IS NULL
