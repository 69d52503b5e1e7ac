-- uses: raw=raw_with_marked_start, daily_prices
SELECT now.*,
    CASE
        WHEN start.symbol IS NULL THEN 'inserted'
        WHEN struct_update(start, symbol := now.symbol) IS DISTINCT FROM now THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM daily_prices AS now
LEFT JOIN daily_prices AS start ON start.symbol = 'START:' || now.symbol AND start.trade_date = now.trade_date
WHERE NOT starts_with(now.symbol, 'START:')
