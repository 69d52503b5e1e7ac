-- uses: attempts
SELECT attempts.* REPLACE (
    CASE WHEN outcome <> 'empty' THEN outcome WHEN session_open IS NULL THEN 'empty_closed' ELSE 'empty_open' END AS outcome
)
FROM attempts
LEFT JOIN market_calendar ON cal_date = run_date
