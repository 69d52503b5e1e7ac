-- uses: cleaned_symbols
SELECT
    raw_symbol,
    symbol,
    count(*) AS row_count,
    count(*) OVER (PARTITION BY symbol) AS spellings,
    CASE WHEN symbol = '' THEN 'blank' WHEN symbol IN (SELECT symbol FROM listings) THEN 'listed' ELSE 'unlisted' END AS status
FROM cleaned_symbols
WHERE raw_symbol IS NOT NULL
GROUP BY raw_symbol, symbol
