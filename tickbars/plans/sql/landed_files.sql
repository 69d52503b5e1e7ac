SELECT dt, line FROM landing_lines
