-- uses: daily_closes
SELECT *,
    avg(close_price) OVER recent AS mean_close,
    mean_close + 2 * stddev_pop(close_price) OVER recent AS upper_band,
    mean_close - 2 * stddev_pop(close_price) OVER recent AS lower_band,
    max(close_price) OVER recent AS highest_close,
    min(close_price) OVER recent AS lowest_close,
    CASE
        WHEN close_price > max(close_price) OVER earlier THEN 'high'
        WHEN close_price < min(close_price) OVER earlier THEN 'low'
        ELSE 'none'
    END AS breakout
FROM daily_closes
WINDOW
    recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING),
    earlier AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20
