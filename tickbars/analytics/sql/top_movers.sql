-- uses: daily_ohlc
SELECT trade_date, board, row_number() OVER (PARTITION BY trade_date, board ORDER BY score DESC, symbol)::INT AS place,
    symbol, intraday_return_pct, total_volume
FROM (
    SELECT *, 'gainers' AS board, intraday_return_pct AS score FROM daily_ohlc
    UNION ALL SELECT *, 'losers', -intraday_return_pct FROM daily_ohlc
    UNION ALL SELECT *, 'active', total_volume FROM daily_ohlc
)
WHERE open_price > 0 AND close_price > 0 AND score > 0
QUALIFY place <= 10
