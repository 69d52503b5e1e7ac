-- uses: ticks, price_spike_ticks
SELECT * FROM (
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
    ANTI JOIN price_spike_ticks USING (symbol, tick_at)
    GROUP BY ALL
)
JOIN (
    SELECT symbol, trade_date, count(neighbours) AS misprints
    FROM ticks
    LEFT JOIN price_spike_ticks USING (symbol, tick_at)
    GROUP BY ALL
) USING (symbol, trade_date)
