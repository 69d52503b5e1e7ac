-- uses: clean_rows
SELECT
    days_late,
    count(*) AS ticks,
    count(DISTINCT symbol) AS symbols,
    count(DISTINCT (symbol, trade_date)) AS bars,
    sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cumulative_share
FROM (
    SELECT symbol, trade_date, (make_timestamp(epoch_us(min(_ingested_at)))::DATE - trade_date - 1)::INT AS days_late
    FROM clean_rows
    WHERE _ingested_at IS NOT NULL
    GROUP BY symbol, trade_date, tick_at
)
GROUP BY days_late
