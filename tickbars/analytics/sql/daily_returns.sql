-- uses: daily_closes
SELECT
    now.symbol,
    now.trade_date,
    now.close_price,
    lag(now.trade_date) OVER history AS previous_date,
    now.close_price / lag(now.close_price) OVER history - 1 AS daily_return,
    now.close_price / past.close_price - 1 AS return_30d,
    now.close_price / first_value(now.close_price) OVER history - 1 AS cumulative_return
FROM daily_closes AS now
ASOF LEFT JOIN daily_closes AS past ON past.symbol = now.symbol AND now.trade_date - 30 >= past.trade_date
WINDOW history AS (PARTITION BY now.symbol ORDER BY now.trade_date)
