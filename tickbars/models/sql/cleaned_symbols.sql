SELECT symbol AS raw_symbol, upper(regexp_replace(raw_ticks.symbol, '^[\s\x{0b}\x{85}\p{Z}]+|[\s\x{0b}\x{85}\p{Z}]+$', '', 'g')) AS symbol
FROM raw_ticks
