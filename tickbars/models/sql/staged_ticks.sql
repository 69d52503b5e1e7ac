-- uses: ticks
SELECT * EXCLUDE (trade_date) FROM ticks
