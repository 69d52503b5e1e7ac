-- uses: judged_responses
SELECT *, sum(records) OVER (PARTITION BY run_date, attempt)::BIGINT AS attempt_records
FROM (
    SELECT
        run_date,
        attempt,
        regexp_replace(request_symbol, '^[\s\x{0b}\x{85}\p{Z}]+|[\s\x{0b}\x{85}\p{Z}]+$', '', 'g') AS symbol,
        count(*) AS requests,
        count(*) FILTER (verdict <> 'good') AS failed_requests,
        sum(len(records))::BIGINT AS records
    FROM judged_responses
    GROUP BY ALL
)
