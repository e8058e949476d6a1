-- Semester pieces of distinct term records, long records cut in five-month steps.
WITH RECURSIVE rec AS (
  SELECT DISTINCT CASE WHEN your_unique_identifier LIKE '%\_' ESCAPE '\' THEN substr(your_unique_identifier, 1, length(your_unique_identifier) - 1) ELSE your_unique_identifier END AS student_id, college_code_branch, CASE WHEN regexp_full_match(trim(enrollment_begin), '[0-9]{8}') THEN try_strptime(trim(enrollment_begin), '%Y%m%d')::DATE END AS "begin", CASE WHEN regexp_full_match(trim(enrollment_end), '[0-9]{8}') THEN try_strptime(trim(enrollment_end), '%Y%m%d')::DATE END AS "end"
  FROM enrollment_detail WHERE graduated = 'N' AND record_found_y_n = 'Y'),
r AS (SELECT *, 12 * (year("end") - year("begin")) + month("end") - month("begin") AS months FROM rec WHERE "begin" IS NOT NULL AND "end" IS NOT NULL),
long AS (
  SELECT student_id, college_code_branch, "begin", "end", 0 AS piece, "begin" AS piece_start FROM r WHERE months >= 6
  UNION ALL
  SELECT student_id, college_code_branch, "begin", "end", piece + 1, CAST(piece_start + INTERVAL 5 MONTH AS DATE)
  FROM long WHERE CAST(piece_start + INTERVAL 5 MONTH AS DATE) < "end"),
pieces AS (
  SELECT student_id, college_code_branch, "begin", "end", CAST(piece AS INTEGER) AS piece, piece_start,
    CAST(piece_start + INTERVAL 5 MONTH AS DATE) AS piece_end,
    CASE WHEN month(piece_start) >= 8 THEN 'Semester 1' WHEN month(piece_start) <= 6 THEN 'Semester 2' ELSE 'Summer' END AS term
  FROM long
  UNION ALL
  SELECT student_id, college_code_branch, "begin", "end", 0, "begin", "end",
    CASE WHEN month("begin") >= 8 AND month("end") >= 8 THEN 'Semester 1' WHEN month("begin") <= 6 AND month("end") <= 6 THEN 'Semester 2' ELSE 'Summer' END
  FROM r WHERE months < 6)
SELECT *, CAST(year(piece_start) + CASE WHEN term = 'Semester 1' THEN 1 ELSE 0 END AS INTEGER) AS academic_year,
  term || ' ' || CAST(year(piece_start) + CASE WHEN term = 'Semester 1' THEN 1 ELSE 0 END AS VARCHAR) AS label
FROM pieces
