-- uses: ticks
SELECT
    symbol,
    trade_date,
    first(open_price ORDER BY tick_at) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY tick_at) AS close_price,
    sum(volume)::BIGINT AS total_volume,
    count(*) AS tick_count
FROM ticks
GROUP BY ALL
