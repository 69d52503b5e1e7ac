-- uses: first_last_ticks
SELECT symbol, trade_date, first_opens AS opens FROM first_last_ticks
