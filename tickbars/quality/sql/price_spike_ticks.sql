-- uses: ticks
SELECT symbol, tick_at, close_price, middle::DOUBLE / 2 AS median_close, neighbours
FROM (
    SELECT *, len(around)::INT AS neighbours, around[(neighbours + 1) // 2] + around[neighbours // 2 + 1] AS middle
    FROM (
        SELECT *, list_sort(list(close_price) OVER (
            PARTITION BY symbol, trade_date ORDER BY tick_at ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
        )) AS around
        FROM ticks
        WHERE close_price > 0
    )
)
WHERE neighbours >= 4 AND abs(2 * close_price - middle) * 10 > middle
