-- uses: corporate_actions=vendor_actions, split_adjusted_prices
SELECT
    symbol,
    trade_date,
    if(recorded_ratio = 1, 'unrecorded', 'misrecorded') AS kind,
    recorded_ratio,
    recorded_ratio * lasting AS observed_ratio,
    symbol IN (SELECT symbol FROM listings) AS listed
FROM (
    SELECT
        *,
        lag(factor) OVER by_date / factor AS recorded_ratio,
        lag(adj_close) OVER by_date / adj_close AS jump,
        median(adj_close) OVER (by_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
            / median(adj_close) OVER (by_date ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS lasting
    FROM split_adjusted_prices
    WHERE adj_close > 0
    WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY lag(trade_date, 3) OVER by_date IS NOT NULL AND lead(trade_date, 2) OVER by_date IS NOT NULL
)
WHERE (jump >= 1.4 AND lasting >= 1.4) OR (jump * 1.4 <= 1 AND lasting * 1.4 <= 1)
