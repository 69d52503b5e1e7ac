-- uses: clean_rows
SELECT *, row_number() OVER (
    PARTITION BY symbol, tick_at
    ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, close_price DESC NULLS LAST,
        open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST, volume DESC NULLS LAST
)::INT AS version_rank
FROM clean_rows
