-- uses: daily_closes
SELECT
    symbol,
    trade_date,
    list_reduce(closes, lambda mean, close: mean + 2 / 13 * (close - mean)) AS ema_12,
    list_reduce(closes, lambda mean, close: mean + 2 / 27 * (close - mean)) AS ema_26,
    100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM (
    SELECT *,
        nullif([closes[i] - closes[i - 1] FOR i IN range(2, len(closes) + 1)], []) AS changes,
        list_reduce([greatest(change, 0) FOR change IN changes], lambda mean, up: mean + (up - mean) / 14) AS gain,
        list_reduce([greatest(-change, 0) FOR change IN changes], lambda mean, down: mean + (down - mean) / 14) AS loss
    FROM (SELECT *, list(close_price::DOUBLE) OVER (PARTITION BY symbol ORDER BY trade_date) AS closes FROM daily_closes)
)
