-- uses: first_last_ticks
SELECT symbol, trade_date, first_opens[1] AS first_open, first_opens[2] AS second_open FROM first_last_ticks
