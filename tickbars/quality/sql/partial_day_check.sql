-- uses: ticks, covered_sessions
SELECT *, CASE WHEN ticks = 0 THEN 'missing' WHEN ticks < usual_ticks / 2 THEN 'partial' ELSE 'ok' END AS status
FROM (
    SELECT
        trade_date,
        count(tick_at) AS ticks,
        count(DISTINCT symbol) AS symbols,
        median(count(tick_at)::DOUBLE) OVER (ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS usual_ticks
    FROM covered_sessions
    LEFT JOIN ticks USING (trade_date)
    GROUP BY trade_date
)
