SELECT * FROM raw_ticks WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
