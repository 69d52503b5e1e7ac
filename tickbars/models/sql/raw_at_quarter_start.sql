SELECT * FROM raw_ticks WHERE _ingested_at IS NULL OR _ingested_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
