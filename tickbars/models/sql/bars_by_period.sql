-- uses: ticks
SELECT
    symbol,
    period,
    if(period = 'week', date_trunc('week', trade_date), date_trunc('month', trade_date))::DATE AS period_start,
    first(open_price ORDER BY tick_at) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY tick_at) AS close_price,
    sum(volume)::BIGINT AS total_volume,
    count(*) AS tick_count,
    count(DISTINCT trade_date) AS trading_days
FROM (SELECT *, unnest(['week', 'month']) AS period FROM ticks)
GROUP BY ALL
