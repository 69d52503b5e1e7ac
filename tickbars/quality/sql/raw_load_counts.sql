SELECT
    _ingested_at,
    _source_file,
    count(*) AS rows_loaded,
    sum(count(*)) OVER (ORDER BY _ingested_at NULLS FIRST, _source_file NULLS FIRST)::BIGINT AS table_rows,
    row_number() OVER (PARTITION BY _source_file ORDER BY _ingested_at NULLS FIRST)::INT AS load_number,
    min("timestamp") AS first_tick_at,
    max("timestamp") AS last_tick_at
FROM raw_ticks
GROUP BY _ingested_at, _source_file
