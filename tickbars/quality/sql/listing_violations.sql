-- uses: clean_rows
SELECT
    clean_rows.symbol,
    CASE
        WHEN listings.symbol IS NULL THEN 'unlisted'
        WHEN trade_date < listed_on THEN 'before_listing'
        ELSE 'after_delisting'
    END AS kind,
    min(trade_date) AS first_date,
    max(trade_date) AS last_date,
    count(DISTINCT trade_date) AS days,
    count(*) AS raw_rows
FROM clean_rows
LEFT JOIN listings ON listings.symbol = clean_rows.symbol
WHERE listings.symbol IS NULL OR trade_date < listed_on OR trade_date >= delisted_on
GROUP BY ALL
