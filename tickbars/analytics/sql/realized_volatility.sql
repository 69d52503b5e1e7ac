-- uses: ticks
SELECT symbol, trade_date, count(*) AS return_count, sqrt(sum(move * move)) AS realized_vol, max(abs(move)) AS largest_move
FROM (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY step)) AS move
    FROM (
        SELECT symbol, trade_date, floor(epoch_us(tick_at) / 3e8) AS step, arg_max(close_price, tick_at) AS close
        FROM ticks
        WHERE close_price > 0
        GROUP BY ALL
    )
)
WHERE move IS NOT NULL
GROUP BY ALL
