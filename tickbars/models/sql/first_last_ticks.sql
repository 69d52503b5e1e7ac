-- uses: ticks
SELECT *, first_opens[1] AS open_price, last_closes[1] AS close_price
FROM (
    SELECT
        symbol,
        trade_date,
        list(open_price ORDER BY tick_at)[1:3] AS first_opens,
        list(close_price ORDER BY tick_at DESC)[1:3] AS last_closes
    FROM ticks
    GROUP BY symbol, trade_date
)
