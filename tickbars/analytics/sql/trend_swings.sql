-- uses: daily_closes
WITH RECURSIVE
    numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS step FROM daily_closes),
    walk AS (
        SELECT symbol, step, trade_date, 'peak' AS kind, trade_date AS turn_date, close_price FROM numbered WHERE step = 1
        UNION ALL
        SELECT symbol, step, trade_date,
            if(reverses, if(kind = 'peak', 'trough', 'peak'), kind),
            if(reverses OR extends, trade_date, turn_date),
            if(reverses OR extends, price, extreme)
        FROM (
            SELECT next.symbol, next.step, next.trade_date, kind, turn_date,
                next.close_price AS price,
                walk.close_price AS extreme,
                if(kind = 'peak', price > extreme, price < extreme) AS extends,
                if(kind = 'peak', price * 10 <= extreme * 9, price * 10 >= extreme * 11) AS reverses
            FROM walk
            JOIN numbered AS next ON next.symbol = walk.symbol AND next.step = walk.step + 1
        )
    )
SELECT symbol, turn_date, kind, close_price, lead(trade_date) OVER history AS confirmed_on
FROM walk
WINDOW history AS (PARTITION BY symbol ORDER BY step)
QUALIFY kind <> lead(kind) OVER history
