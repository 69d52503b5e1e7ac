SELECT
    as_of,
    max_loaded_at,
    age // 1000000 AS age_seconds,
    CASE WHEN age IS NULL OR age > 48 * 3.6e9 THEN 'error' WHEN age > 26 * 3.6e9 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT as_of, max(_ingested_at) AS max_loaded_at, epoch_us(as_of) - epoch_us(max(_ingested_at)) AS age
    FROM (SELECT to_timestamp(epoch(cal_date) + 6 * 3600) AS as_of FROM market_calendar)
    LEFT JOIN (SELECT DISTINCT _ingested_at FROM raw_ticks) ON _ingested_at <= as_of
    GROUP BY as_of
)
