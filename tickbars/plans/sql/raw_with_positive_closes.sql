SELECT * FROM raw_ticks WHERE close::DECIMAL(38, 9) > 0
