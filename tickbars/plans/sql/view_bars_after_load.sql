-- uses: raw=raw_after_load, bars
SELECT symbol, trade_date, tick_count AS staged_ticks, close_price AS view_close, total_volume AS view_volume FROM bars
