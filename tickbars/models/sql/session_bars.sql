-- uses: ticks
SELECT
    symbol,
    trade_date,
    CASE
        WHEN session_open IS NULL OR session_close IS NULL THEN 'closed'
        WHEN tick_at < session_open THEN 'pre'
        WHEN tick_at < session_close THEN 'regular'
        ELSE 'post'
    END AS phase,
    first(open_price ORDER BY tick_at) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY tick_at) AS close_price,
    sum(volume)::BIGINT AS total_volume,
    count(*) AS tick_count
FROM ticks
LEFT JOIN market_calendar ON cal_date = trade_date
GROUP BY ALL
