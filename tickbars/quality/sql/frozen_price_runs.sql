-- uses: ticks
SELECT symbol, min(tick_at) AS run_start, max(tick_at) AS run_end, price, count(*) AS tick_count, sum(volume)::BIGINT AS total_volume
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY symbol, trade_date ORDER BY tick_at)
            - row_number() OVER (PARTITION BY symbol, trade_date, price ORDER BY tick_at) AS run
    FROM (
        SELECT *, if(open_price = close_price AND high_price = close_price AND low_price = close_price, close_price, NULL) AS price
        FROM ticks
    )
)
WHERE price IS NOT NULL
GROUP BY symbol, trade_date, price, run
HAVING count(*) >= 5
