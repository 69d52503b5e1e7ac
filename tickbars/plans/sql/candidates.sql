-- uses: candidate_ticks
SELECT
    run_date,
    count(*) AS candidate_bars,
    (sum(bad_closes) + count(*) FILTER (close IS NULL) + count(*) FILTER (high IS NULL) + count(*) FILTER (high < low))::BIGINT
        AS failures
FROM (
    SELECT
        run_date,
        count(*) FILTER (close_price IS NULL OR close_price <= 0) AS bad_closes,
        last(close_price ORDER BY tick_at) AS close,
        max(high_price) AS high,
        min(low_price) AS low
    FROM candidate_ticks
    GROUP BY run_date, symbol, trade_date
)
GROUP BY run_date
