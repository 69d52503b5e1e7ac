-- uses: daily_closes
SELECT
    symbol,
    trade_date,
    if(short_sum * long_count > long_sum * short_count, 'up', 'down') AS signal,
    short_sum / short_count AS short_avg,
    long_sum / long_count AS long_avg
FROM (
    SELECT *,
        sum(close_price) OVER week AS short_sum,
        count(*) OVER week AS short_count,
        sum(close_price) OVER month AS long_sum,
        count(*) OVER month AS long_count
    FROM daily_closes
    WINDOW
        week AS (PARTITION BY symbol ORDER BY trade_date RANGE INTERVAL 6 DAYS PRECEDING),
        month AS (PARTITION BY symbol ORDER BY trade_date RANGE INTERVAL 29 DAYS PRECEDING)
)
WHERE short_sum * long_count <> long_sum * short_count
QUALIFY signal <> lag(signal) OVER (PARTITION BY symbol ORDER BY trade_date)
