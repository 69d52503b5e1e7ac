-- uses: parsed_lines
SELECT symbol, "timestamp", open, high, low, close, volume, _ingested_at, _source_file
FROM parsed_lines
WHERE reason IS NULL
