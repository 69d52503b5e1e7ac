SELECT
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value,
    if(column_name IN ('open', 'high', 'low', 'close', 'volume'), count(*) FILTER (number <= 0), NULL) AS non_positive_count
FROM (
    SELECT 'symbol' AS column_name, symbol AS value, NULL::DOUBLE AS number FROM raw_ticks
    UNION ALL SELECT 'timestamp', epoch_us("timestamp")::VARCHAR, NULL FROM raw_ticks
    UNION ALL SELECT 'open', (open + 0)::VARCHAR, open FROM raw_ticks
    UNION ALL SELECT 'high', (high + 0)::VARCHAR, high FROM raw_ticks
    UNION ALL SELECT 'low', (low + 0)::VARCHAR, low FROM raw_ticks
    UNION ALL SELECT 'close', (close + 0)::VARCHAR, close FROM raw_ticks
    UNION ALL SELECT 'volume', volume::VARCHAR, volume FROM raw_ticks
    UNION ALL SELECT '_ingested_at', epoch_us(_ingested_at)::VARCHAR, NULL FROM raw_ticks
    UNION ALL SELECT '_source_file', _source_file, NULL FROM raw_ticks
)
GROUP BY column_name
