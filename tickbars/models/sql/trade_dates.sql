-- uses: ticks
SELECT symbol, tick_at, trade_date FROM ticks
