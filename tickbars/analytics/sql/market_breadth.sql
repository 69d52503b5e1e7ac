-- uses: close_returns
SELECT
    trade_date,
    count(*) FILTER (daily_return > 0) AS advancers,
    count(*) FILTER (daily_return < 0) AS decliners,
    count(*) FILTER (daily_return = 0) AS unchanged,
    sum(sum(sign(daily_return))) OVER (ORDER BY trade_date)::BIGINT AS advance_decline_line,
    median(daily_return) AS median_return,
    100 * product(1 + avg(daily_return)) OVER (ORDER BY trade_date) AS index_level
FROM close_returns
GROUP BY trade_date
