-- Term records first reported after an extract that covered their start.
WITH r AS (
  SELECT CASE WHEN your_unique_identifier LIKE '%\_' ESCAPE '\' THEN substr(your_unique_identifier, 1, length(your_unique_identifier) - 1) ELSE your_unique_identifier END AS sid, college_code_branch, CASE WHEN regexp_full_match(trim(enrollment_begin), '[0-9]{8}') THEN try_strptime(trim(enrollment_begin), '%Y%m%d')::DATE END AS b, as_of FROM enrollment_detail
  WHERE graduated = 'N' AND record_found_y_n = 'Y'),
rec AS (SELECT sid, college_code_branch, b, min(as_of) AS first_as_of FROM r WHERE b IS NOT NULL GROUP BY ALL),
x AS (SELECT DISTINCT CASE WHEN your_unique_identifier LIKE '%\_' ESCAPE '\' THEN substr(your_unique_identifier, 1, length(your_unique_identifier) - 1) ELSE your_unique_identifier END AS sid, as_of FROM enrollment_detail),
e AS (SELECT rec.*, (SELECT min(x.as_of) FROM x WHERE x.sid = rec.sid AND x.as_of >= rec.b) AS expected_as_of FROM rec)
SELECT sid AS student_id, college_code_branch, b AS "begin", first_as_of, expected_as_of,
  CAST(date_diff('day', expected_as_of, first_as_of) AS INTEGER) AS days_late
FROM e WHERE first_as_of > expected_as_of
