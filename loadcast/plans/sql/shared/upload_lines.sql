SELECT * EXCLUDE (lines), unnest(lines) AS fields, generate_subscripts(lines, 1) AS line_no
FROM $upload_files
