-- uses: accepted_rows
SELECT * REPLACE (TIMESTAMPTZ '2025-06-01 00:00:00+00' AS _ingested_at) FROM accepted_rows
