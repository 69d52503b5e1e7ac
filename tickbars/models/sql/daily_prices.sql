-- uses: daily_ohlc
SELECT * EXCLUDE (total, days),
    ((sign(total) * ((2 * abs(total) + days) // (2 * days)))::DECIMAL(28, 0) * 0.000000001)::DECIMAL(38, 9)
        AS close_price_7d_avg
FROM (
    SELECT *,
        sum((close_price * 1000000000)::HUGEINT) OVER week AS total,
        nullif(count(close_price) OVER week, 0) AS days
    FROM daily_ohlc
    WINDOW week AS (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
