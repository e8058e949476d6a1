-- Dense trace id over (as_of, file, line).
SELECT extract_file, line_no, row_number() OVER (ORDER BY as_of, extract_file, line_no) AS row_id FROM enrollment_detail
