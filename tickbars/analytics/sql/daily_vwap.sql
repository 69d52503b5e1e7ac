-- uses: ticks
SELECT
    symbol,
    trade_date,
    count(*) AS tick_count,
    sum(volume)::BIGINT AS total_volume,
    sum((high_price + low_price + close_price) / 3 * volume) AS turnover,
    turnover / total_volume AS vwap
FROM ticks
WHERE high_price > 0 AND low_price > 0 AND close_price > 0 AND volume > 0
GROUP BY symbol, trade_date
