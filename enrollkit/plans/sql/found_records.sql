-- Lines of students with a found record, without their not-found lines.
SELECT extract_file, line_no, as_of, your_unique_identifier, record_found_y_n FROM (
  SELECT *, bool_or(record_found_y_n = 'Y') OVER (PARTITION BY as_of, your_unique_identifier) AS q FROM enrollment_detail)
WHERE q AND record_found_y_n IS DISTINCT FROM 'N'
