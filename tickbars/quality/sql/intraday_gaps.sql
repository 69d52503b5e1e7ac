-- uses: ticks
SELECT
    symbol,
    lag(tick_at) OVER (PARTITION BY symbol, trade_date ORDER BY tick_at) AS gap_start,
    tick_at AS gap_end,
    trade_date,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM ticks
JOIN market_calendar ON cal_date = trade_date AND session_open <= tick_at AND tick_at < session_close
QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 1800000000
