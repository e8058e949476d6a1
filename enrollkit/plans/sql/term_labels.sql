-- Semester and academic year of each term line.
WITH t AS (SELECT extract_file, line_no, b, CASE WHEN month(b) >= 8 THEN 'Semester 1' WHEN month(b) <= 6 THEN 'Semester 2' ELSE 'Summer' END AS term FROM (SELECT *, CASE WHEN regexp_full_match(trim(enrollment_begin), '[0-9]{8}') THEN try_strptime(trim(enrollment_begin), '%Y%m%d')::DATE END AS b FROM enrollment_detail) WHERE graduated = 'N' AND b IS NOT NULL)
SELECT extract_file, line_no, term, CAST(year(b) + CASE WHEN term = 'Semester 1' THEN 1 ELSE 0 END AS INTEGER) AS academic_year,
  term || ' ' || CAST(year(b) + CASE WHEN term = 'Semester 1' THEN 1 ELSE 0 END AS VARCHAR) AS label FROM t
