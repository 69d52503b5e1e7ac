-- uses: ticks
SELECT *,
    total_volume / sum(total_volume) OVER (PARTITION BY symbol) AS volume_share,
    sum(total_volume) OVER (PARTITION BY symbol ORDER BY slot) / sum(total_volume) OVER (PARTITION BY symbol) AS cumulative_share
FROM (
    SELECT
        symbol,
        ((epoch_us(tick_at) - epoch_us(session_open)) // 1800000000)::INT AS slot,
        count(*) AS tick_count,
        sum(volume)::BIGINT AS total_volume
    FROM ticks
    JOIN market_calendar ON cal_date = trade_date AND session_open <= tick_at AND tick_at < session_close
    WHERE volume > 0
    GROUP BY ALL
)
