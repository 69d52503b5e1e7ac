-- uses: peer_returns
SELECT
    a.symbol AS symbol_a,
    b.symbol AS symbol_b,
    a.peer_group,
    count(*) AS common_days,
    if(var_pop(a.daily_return) * var_pop(b.daily_return) > 0, corr(a.daily_return, b.daily_return), NULL) AS correlation
FROM peer_returns AS a
JOIN peer_returns AS b ON a.peer_group = b.peer_group AND a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.peer_group
HAVING count(*) >= 30
