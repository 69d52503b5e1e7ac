-- uses: daily_closes
SELECT
    symbol,
    count(*) AS day_count,
    exp(regr_slope(level, day)) AS daily_growth,
    exp(regr_intercept(level, day)) AS start_level,
    exp(regr_intercept(level, day) + regr_slope(level, day) * (max(day) + 7)) AS projected_close,
    if(min(level) < max(level), regr_r2(level, day), NULL) AS r_squared
FROM (SELECT symbol, ln(close_price) AS level, trade_date - min(trade_date) OVER (PARTITION BY symbol) AS day FROM daily_closes)
GROUP BY symbol
HAVING count(*) >= 10
