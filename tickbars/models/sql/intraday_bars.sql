-- uses: ticks
SELECT
    symbol,
    bar_minutes,
    to_timestamp(floor(epoch_us(tick_at) / (bar_minutes * 6e7)) * bar_minutes * 60) AS bar_start,
    first(open_price ORDER BY tick_at) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY tick_at) AS close_price,
    sum(volume)::BIGINT AS total_volume,
    count(*) AS tick_count
FROM (SELECT *, unnest([5, 60]) AS bar_minutes FROM ticks)
GROUP BY ALL
