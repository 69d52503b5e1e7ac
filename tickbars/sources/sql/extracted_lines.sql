-- uses: judged_responses, attempts
SELECT NULL::BIGINT AS line_id, run_date AS dt, unnest(judged_responses.records)::VARCHAR AS line
FROM judged_responses
JOIN attempts USING (run_date, attempt)
WHERE landed
