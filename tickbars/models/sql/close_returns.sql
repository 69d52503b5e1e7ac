-- uses: daily_closes
SELECT symbol, trade_date, (close_price - previous)::DOUBLE / previous::DOUBLE AS daily_return
FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous FROM daily_closes)
WHERE previous IS NOT NULL
