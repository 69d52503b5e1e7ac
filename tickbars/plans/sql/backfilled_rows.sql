-- uses: lines=extracted_lines, accepted_rows
SELECT * FROM accepted_rows WHERE _source_file[4:13] BETWEEN '2025-05-10' AND '2025-05-22'
