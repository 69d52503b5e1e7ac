-- uses: clean_rows
SELECT
    symbol,
    to_timestamp((floor(epoch_us(tick_at) / 3e8) - steps_back) * 300) AS window_start,
    min(close_price) AS low_close,
    max(close_price) AS high_close,
    high_close / low_close - 1 AS move
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM clean_rows WHERE close_price > 0)
GROUP BY 1, 2
HAVING high_close * 100 >= low_close * 105
