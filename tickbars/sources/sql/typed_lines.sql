-- uses: parsed_lines
SELECT line_id, dt, symbol, "timestamp", open, high, low, close, volume FROM parsed_lines WHERE reason IS NULL
