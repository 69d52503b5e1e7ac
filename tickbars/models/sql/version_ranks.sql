-- uses: ranked_rows
SELECT symbol, tick_at, _ingested_at, _source_file, version_rank FROM ranked_rows
