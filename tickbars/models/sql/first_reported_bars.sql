-- uses: ranked_rows
SELECT
    symbol,
    trade_date,
    first(open_price ORDER BY tick_at) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY tick_at) AS close_price,
    sum(volume)::BIGINT AS total_volume
FROM (
    SELECT * FROM ranked_rows
    WHERE _ingested_at IS NULL OR epoch_us(_ingested_at) <= epoch_us(trade_date + INTERVAL 36 HOURS)
    QUALIFY version_rank = min(version_rank) OVER (PARTITION BY symbol, tick_at)
)
GROUP BY ALL
