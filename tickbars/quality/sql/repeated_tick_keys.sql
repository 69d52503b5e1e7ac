-- uses: clean_rows
SELECT
    symbol,
    tick_at,
    count(*) AS occurrences,
    count(DISTINCT [_ingested_at]) AS loads,
    count(DISTINCT [open_price, high_price, low_price, close_price, volume]) AS variants
FROM clean_rows
GROUP BY ALL
HAVING count(*) > 1
