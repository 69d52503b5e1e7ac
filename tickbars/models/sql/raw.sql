SELECT * FROM raw_ticks
