SELECT * FROM $demand_lines
