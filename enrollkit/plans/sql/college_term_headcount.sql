-- Distinct students per college and semester label.
WITH t AS (SELECT *, CASE WHEN month(b) >= 8 THEN 'Semester 1' WHEN month(b) <= 6 THEN 'Semester 2' ELSE 'Summer' END AS term FROM (SELECT *, CASE WHEN regexp_full_match(trim(enrollment_begin), '[0-9]{8}') THEN try_strptime(trim(enrollment_begin), '%Y%m%d')::DATE END AS b, CASE WHEN your_unique_identifier LIKE '%\_' ESCAPE '\' THEN substr(your_unique_identifier, 1, length(your_unique_identifier) - 1) ELSE your_unique_identifier END AS sid FROM enrollment_detail) WHERE graduated = 'N' AND b IS NOT NULL)
SELECT college_code_branch, term || ' ' || CAST(year(b) + CASE WHEN term = 'Semester 1' THEN 1 ELSE 0 END AS VARCHAR) AS label,
  count(DISTINCT sid) AS students
FROM t WHERE college_code_branch IS NOT NULL GROUP BY ALL
