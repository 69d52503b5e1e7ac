-- uses: bars, covered_sessions
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS sessions
FROM (
    SELECT symbol, trade_date, session - row_number() OVER (PARTITION BY symbol ORDER BY session) AS run
    FROM (
        SELECT symbol, trade_date, session
        FROM listings
        JOIN covered_sessions
            ON trade_date >= coalesce(listed_on, trade_date) AND trade_date < coalesce(delisted_on, trade_date + 1)
    )
    ANTI JOIN bars USING (symbol, trade_date)
)
GROUP BY symbol, run
