-- uses: daily_closes
SELECT
    symbol,
    fall AS max_drawdown,
    (SELECT min(trade_date) FROM daily_closes c WHERE fall > 0 AND c.symbol = worst.symbol AND c.close_price = peak) AS peak_date,
    if(fall > 0, trade_date, NULL) AS trough_date,
    (
        SELECT min(trade_date) FROM daily_closes c
        WHERE fall > 0 AND c.symbol = worst.symbol AND c.trade_date > worst.trade_date AND c.close_price >= peak
    ) AS recovery_date
FROM (
    SELECT *, ((peak - close_price) * 1000000000)::DOUBLE / (peak * 1000000000)::DOUBLE AS fall
    FROM (SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak FROM daily_closes)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, trade_date) = 1
) AS worst
