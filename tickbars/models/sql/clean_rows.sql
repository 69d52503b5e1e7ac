-- uses: raw
SELECT
    upper(regexp_replace(symbol, '^[\s\x{0b}\x{85}\p{Z}]+|[\s\x{0b}\x{85}\p{Z}]+$', '', 'g')) AS symbol,
    "timestamp" AS tick_at,
    make_timestamp(epoch_us("timestamp"))::DATE AS trade_date,
    open::DECIMAL(38, 9) AS open_price,
    high::DECIMAL(38, 9) AS high_price,
    low::DECIMAL(38, 9) AS low_price,
    close::DECIMAL(38, 9) AS close_price,
    volume,
    _ingested_at,
    _source_file
FROM raw
WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
