SELECT
    _source_file,
    count(*) AS row_count,
    count(*) FILTER (symbol IS NULL OR "timestamp" IS NULL) AS null_keys,
    count(*) FILTER (close IS NULL OR isnan(close) OR close <= 0) AS bad_closes,
    count(*) FILTER (round(high, 9) < round(low, 9)) AS inverted_ticks,
    max("timestamp") AS newest_tick_at
FROM raw_ticks
GROUP BY _source_file
