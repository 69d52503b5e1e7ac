-- uses: ticks
SELECT cal_date AS trade_date, row_number() OVER (ORDER BY cal_date) AS session
FROM market_calendar
WHERE session_open IS NOT NULL AND cal_date BETWEEN (SELECT min(trade_date) FROM ticks) AND (SELECT max(trade_date) FROM ticks)
