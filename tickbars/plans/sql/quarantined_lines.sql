-- uses: parsed_lines
SELECT line_id, dt, reason, field, line FROM parsed_lines WHERE reason IS NOT NULL
