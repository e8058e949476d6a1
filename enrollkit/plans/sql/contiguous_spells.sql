-- Import-style spell numbers of every dated found line.
WITH listed AS (SELECT opeid, arg_max_null(ncesid, line_no) AS ncesid FROM college_list GROUP BY opeid),
codes AS (SELECT DISTINCT college_code_branch FROM enrollment_detail WHERE college_code_branch IS NOT NULL AND trim(college_code_branch) <> '' AND regexp_full_match(college_code_branch, '[0-9]{6}-[0-9]{2}')),
resolved AS (SELECT c.college_code_branch, CASE WHEN b.opeid IS NOT NULL THEN b.ncesid ELSE m.ncesid END AS ncesid
  FROM codes c LEFT JOIN listed b ON b.opeid = CAST(CAST(substr(c.college_code_branch,1,6) || substr(c.college_code_branch,8,2) AS BIGINT) AS VARCHAR) LEFT JOIN listed m ON m.opeid = CAST(CAST(substr(c.college_code_branch,1,6) || '00' AS BIGINT) AS VARCHAR)),
lines AS (
  SELECT l.extract_file, l.line_no, l.as_of, substr(l.your_unique_identifier, 1, length(l.your_unique_identifier) - 1) AS student_id,
    coalesce(r.ncesid, l.college_code_branch) AS college, l.graduated, l.enrollment_status, l.degree_title, l._2_year_4_year, l.major,
    CASE WHEN l.graduated = 'Y' THEN CASE WHEN regexp_full_match(trim(l.graduation_date), '[0-9]{8}') THEN try_strptime(trim(l.graduation_date), '%Y%m%d')::DATE END WHEN l.graduated = 'N' THEN CASE WHEN regexp_full_match(trim(l.enrollment_begin), '[0-9]{8}') THEN try_strptime(trim(l.enrollment_begin), '%Y%m%d')::DATE END END AS "begin",
    CASE WHEN l.graduated = 'Y' THEN CASE WHEN regexp_full_match(trim(l.graduation_date), '[0-9]{8}') THEN try_strptime(trim(l.graduation_date), '%Y%m%d')::DATE END WHEN l.graduated = 'N' THEN CASE WHEN regexp_full_match(trim(l.enrollment_end), '[0-9]{8}') THEN try_strptime(trim(l.enrollment_end), '%Y%m%d')::DATE END END AS "end"
  FROM enrollment_detail l LEFT JOIN resolved r ON r.college_code_branch = l.college_code_branch
  WHERE l.record_found_y_n = 'Y' AND l.college_code_branch IS NOT NULL AND trim(l.college_code_branch) <> ''),
dated AS (SELECT * FROM lines WHERE "begin" IS NOT NULL AND "end" IS NOT NULL),
prev AS (SELECT *, lag("end") OVER p AS pe, lag(graduated) OVER p AS pg FROM dated
  WINDOW p AS (PARTITION BY as_of, student_id, college ORDER BY "begin", extract_file, line_no)),
numbered AS (SELECT *, CAST(sum(CASE WHEN pe IS NULL OR date_diff('day', pe, "begin") > 131 OR (pg = 'Y' AND graduated IS DISTINCT FROM 'Y') THEN 1 ELSE 0 END)
  OVER (PARTITION BY as_of, student_id, college ORDER BY "begin", extract_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell_no FROM prev)
SELECT extract_file, line_no, as_of, student_id, college, "begin", "end", spell_no FROM numbered
