-- uses: judged_responses
SELECT *,
    coalesce(attempt = min(attempt) FILTER (outcome = 'ok' AND attempt BETWEEN 1 AND 3) OVER (PARTITION BY run_date), false)
        AS landed
FROM (
    SELECT *,
        CASE WHEN no_answers + http_errors + bad_bodies > 0 THEN 'failed' WHEN records > 0 THEN 'ok' ELSE 'empty' END
            AS outcome
    FROM (
        SELECT
            run_date,
            attempt,
            count(*) FILTER (verdict = 'no_answer') AS no_answers,
            count(*) FILTER (verdict = 'http_error') AS http_errors,
            count(*) FILTER (verdict = 'bad_body') AS bad_bodies,
            count(*) FILTER (verdict = 'good') AS good_responses,
            sum(len(records))::BIGINT AS records
        FROM judged_responses
        GROUP BY ALL
    )
)
