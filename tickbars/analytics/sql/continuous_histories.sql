-- uses: daily_closes, resolve_symbol_renames
WITH
    closes AS (
        SELECT coalesce(current_symbol, symbol) AS company, trade_date, symbol AS traded_as, close_price
        FROM daily_closes
        LEFT JOIN resolve_symbol_renames USING (symbol)
        QUALIFY row_number() OVER (PARTITION BY company, trade_date ORDER BY hops, symbol DESC) = 1
    ),
    splits AS (
        SELECT coalesce(current_symbol, symbol) AS company, ex_date, arg_max(ratio, action_id) AS ratio
        FROM corporate_actions
        LEFT JOIN resolve_symbol_renames USING (symbol)
        WHERE kind = 'split' AND isfinite(ratio) AND ratio > 0
        GROUP BY ALL
    )
SELECT
    closes.company AS symbol,
    trade_date,
    traded_as,
    close_price,
    coalesce(product(ratio), 1) AS factor,
    close_price / factor AS adj_close
FROM closes
LEFT JOIN splits ON splits.company = closes.company AND ex_date > trade_date
GROUP BY closes.company, trade_date, traded_as, close_price
