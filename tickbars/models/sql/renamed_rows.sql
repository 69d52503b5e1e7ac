SELECT * RENAME ("timestamp" AS tick_at, open AS open_price, high AS high_price, low AS low_price, close AS close_price)
FROM raw_ticks
