-- All of raw, and once more under marked symbols the rows from before the update.
SELECT * FROM raw_ticks
UNION ALL
SELECT * REPLACE ('START:' || regexp_replace(symbol, '^[\s\x{0b}\x{85}\p{Z}]+|[\s\x{0b}\x{85}\p{Z}]+$', '', 'g') AS symbol)
FROM raw_ticks
WHERE _ingested_at IS NULL OR _ingested_at < TIMESTAMPTZ '2025-04-15 00:00:00+00'
