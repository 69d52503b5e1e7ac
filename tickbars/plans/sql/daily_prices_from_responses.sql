-- uses: lines=extracted_lines, raw=accepted_rows, daily_prices
SELECT * FROM daily_prices
