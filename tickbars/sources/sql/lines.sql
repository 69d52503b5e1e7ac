SELECT * FROM landing_lines
