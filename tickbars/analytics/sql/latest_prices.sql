-- uses: ticks
SELECT
    latest.symbol,
    issuer,
    latest.tick_at AS last_tick_at,
    latest.close_price AS last_price,
    arg_max(earlier.close_price, earlier.tick_at) AS previous_close,
    last_price / previous_close - 1 AS day_return,
    max(epoch_us(latest.tick_at)) OVER () - epoch_us(latest.tick_at) > 120 * 3.6e9 AS is_stale
FROM (SELECT * FROM ticks WHERE close_price > 0 QUALIFY tick_at = max(tick_at) OVER (PARTITION BY symbol)) AS latest
LEFT JOIN ticks AS earlier ON earlier.symbol = latest.symbol AND earlier.trade_date < latest.trade_date AND earlier.close_price > 0
LEFT JOIN listings ON listings.symbol = latest.symbol
GROUP BY latest.symbol, issuer, latest.tick_at, latest.close_price
