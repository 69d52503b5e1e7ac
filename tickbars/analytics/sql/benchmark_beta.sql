-- uses: close_returns
SELECT
    own.symbol,
    count(*) AS pair_count,
    if(var_pop(market.daily_return) > 0, regr_slope(own.daily_return, market.daily_return), NULL) AS beta,
    avg(own.daily_return) - beta * avg(market.daily_return) AS alpha,
    if(var_pop(own.daily_return) * var_pop(market.daily_return) > 0, corr(own.daily_return, market.daily_return), NULL)
        AS correlation
FROM close_returns AS own
JOIN close_returns AS market ON market.trade_date = own.trade_date AND market.symbol = 'IDX0' AND own.symbol <> 'IDX0'
GROUP BY own.symbol
HAVING count(*) >= 20
