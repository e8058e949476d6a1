-- Island numbers per (as_of, student, college name) of found, dated extract lines.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(enrollment_begin), '[0-9]{8}') THEN try_strptime(trim(enrollment_begin), '%Y%m%d')::DATE END AS b,
    CASE WHEN regexp_full_match(trim(enrollment_end), '[0-9]{8}') THEN try_strptime(trim(enrollment_end), '%Y%m%d')::DATE END AS e,
    CASE WHEN regexp_full_match(trim(graduation_date), '[0-9]{8}') THEN try_strptime(trim(graduation_date), '%Y%m%d')::DATE END AS g
  FROM enrollment_detail
  WHERE record_found_y_n = 'Y' AND college_code_branch IS NOT NULL AND trim(college_code_branch) <> ''
), lines AS (
  SELECT extract_file, line_no, as_of,
    substr(your_unique_identifier, 1, length(your_unique_identifier) - 1) AS student_id,
    college_name,
    CASE WHEN graduated = 'Y' THEN g WHEN graduated = 'N' THEN b END AS "begin",
    CASE WHEN graduated = 'Y' THEN g WHEN graduated = 'N' THEN e END AS "end"
  FROM parsed
), dated AS (
  SELECT * FROM lines WHERE "begin" IS NOT NULL AND "end" IS NOT NULL
), prev AS (
  SELECT *, lag("end") OVER (PARTITION BY as_of, student_id, college_name
                            ORDER BY "end", "begin", extract_file, line_no) AS previous_end
  FROM dated
)
SELECT extract_file, line_no, as_of, student_id, college_name, "begin", "end", previous_end,
  CAST(sum(CASE WHEN date_diff('day', previous_end, "begin") >= 131 THEN 1 ELSE 0 END)
       OVER (PARTITION BY as_of, student_id, college_name ORDER BY "begin", "end", extract_file, line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS island_no
FROM prev
