-- uses: candidates
SELECT *,
    max(run_date) FILTER (outcome = 'published') OVER (ORDER BY run_date) AS published_run_date,
    coalesce(arg_max(candidate_bars, run_date) FILTER (outcome = 'published') OVER (ORDER BY run_date), 0) AS published_bars
FROM (
    SELECT
        run_date,
        CASE
            WHEN NOT landed THEN 'extract_failed'
            WHEN run_date IN (SELECT dt FROM parsed_lines WHERE reason IS NOT NULL) THEN 'load_failed'
            WHEN failures > 0 THEN 'tests_failed'
            ELSE 'published'
        END AS outcome,
        candidate_bars,
        failures
    FROM (SELECT run_date, bool_or(landed) AS landed FROM attempts GROUP BY run_date)
    LEFT JOIN candidates USING (run_date)
)
