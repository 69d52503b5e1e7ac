-- uses: bars
SELECT
    bars.symbol,
    trade_date,
    coalesce(product(ratio), 1) AS factor,
    open_price / factor AS adj_open,
    high_price / factor AS adj_high,
    low_price / factor AS adj_low,
    close_price / factor AS adj_close,
    total_volume * factor AS adj_volume
FROM bars
LEFT JOIN (
    SELECT symbol, ex_date, arg_max(ratio, action_id) AS ratio
    FROM corporate_actions
    WHERE kind = 'split' AND isfinite(ratio) AND ratio > 0
    GROUP BY ALL
) AS splits ON splits.symbol = bars.symbol AND ex_date > trade_date
GROUP BY bars.symbol, trade_date, open_price, high_price, low_price, close_price, total_volume
