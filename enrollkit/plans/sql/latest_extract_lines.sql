-- Lines of the newest extract.
SELECT extract_file, line_no, as_of, your_unique_identifier FROM enrollment_detail
WHERE as_of = (SELECT max(as_of) FROM enrollment_detail)
