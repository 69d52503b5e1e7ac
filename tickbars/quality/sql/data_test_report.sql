-- uses: ticks, bars
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'staging' AS model, 'symbol_not_null' AS test_name, count(*) AS failures FROM ticks WHERE symbol IS NULL
    UNION ALL SELECT 'staging', 'tick_at_not_null', count(*) FROM ticks WHERE tick_at IS NULL
    UNION ALL SELECT 'staging', 'close_not_null', count(*) FROM ticks WHERE close_price IS NULL
    UNION ALL SELECT 'staging', 'close_positive', count(*) FROM ticks WHERE close_price <= 0
    UNION ALL SELECT 'staging', 'key_unique', count(*) FROM (SELECT 1 FROM ticks GROUP BY symbol, tick_at HAVING count(*) > 1)
    UNION ALL SELECT 'fact', 'symbol_not_null', count(*) FROM bars WHERE symbol IS NULL
    UNION ALL SELECT 'fact', 'trade_date_not_null', count(*) FROM bars WHERE trade_date IS NULL
    UNION ALL SELECT 'fact', 'close_not_null', count(*) FROM bars WHERE close_price IS NULL
    UNION ALL SELECT 'fact', 'high_not_null', count(*) FROM bars WHERE high_price IS NULL
    UNION ALL SELECT 'fact', 'high_at_least_low', count(*) FROM bars WHERE high_price < low_price
    UNION ALL SELECT 'fact', 'key_unique', count(*) FROM (SELECT 1 FROM bars GROUP BY symbol, trade_date HAVING count(*) > 1)
)
