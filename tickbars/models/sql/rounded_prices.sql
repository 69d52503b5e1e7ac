SELECT
    open, high, low, close,
    open::DECIMAL(38, 9) AS open_price,
    high::DECIMAL(38, 9) AS high_price,
    low::DECIMAL(38, 9) AS low_price,
    close::DECIMAL(38, 9) AS close_price
FROM raw_ticks
