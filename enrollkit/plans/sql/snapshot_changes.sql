-- Records added, removed or changed between consecutive extracts of a student.
WITH k AS (
  SELECT CASE WHEN your_unique_identifier LIKE '%\_' ESCAPE '\' THEN substr(your_unique_identifier, 1, length(your_unique_identifier) - 1) ELSE your_unique_identifier END AS sid, as_of, college_code_branch, enrollment_begin, graduation_date,
    max(enrollment_end) AS e, max(enrollment_status) AS s
  FROM enrollment_detail WHERE record_found_y_n IS DISTINCT FROM 'N' GROUP BY ALL),
dts AS (SELECT sid, as_of, lag(as_of) OVER (PARTITION BY sid ORDER BY as_of) AS prev_as_of FROM (SELECT DISTINCT sid, as_of FROM k)),
pairs AS (SELECT * FROM dts WHERE prev_as_of IS NOT NULL),
cur AS (SELECT p.sid, p.as_of, p.prev_as_of, k.college_code_branch, k.enrollment_begin, k.graduation_date, k.e, k.s FROM pairs p JOIN k ON k.sid = p.sid AND k.as_of = p.as_of),
prv AS (SELECT p.sid, p.as_of, p.prev_as_of, k.college_code_branch, k.enrollment_begin, k.graduation_date, k.e, k.s FROM pairs p JOIN k ON k.sid = p.sid AND k.as_of = p.prev_as_of)
SELECT coalesce(c.sid, v.sid) AS student_id, coalesce(c.as_of, v.as_of) AS as_of, coalesce(c.prev_as_of, v.prev_as_of) AS prev_as_of,
  coalesce(c.college_code_branch, v.college_code_branch) AS college_code_branch,
  coalesce(c.enrollment_begin, v.enrollment_begin) AS enrollment_begin,
  coalesce(c.graduation_date, v.graduation_date) AS graduation_date,
  CASE WHEN v.sid IS NULL THEN 'added' WHEN c.sid IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur c FULL OUTER JOIN prv v ON c.sid = v.sid AND c.as_of = v.as_of
  AND c.college_code_branch IS NOT DISTINCT FROM v.college_code_branch
  AND c.enrollment_begin IS NOT DISTINCT FROM v.enrollment_begin
  AND c.graduation_date IS NOT DISTINCT FROM v.graduation_date
WHERE v.sid IS NULL OR c.sid IS NULL OR c.e IS DISTINCT FROM v.e OR c.s IS DISTINCT FROM v.s
