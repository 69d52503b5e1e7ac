-- uses: ranked_rows
SELECT * EXCLUDE (version_rank) FROM ranked_rows WHERE version_rank = 1
