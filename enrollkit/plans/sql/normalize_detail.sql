-- The import's working fields of every line.
SELECT extract_file, line_no, substr(your_unique_identifier, 1, length(your_unique_identifier) - 1) AS student_id,
  CASE WHEN regexp_full_match(substr(high_school_grad_date, 1, 4), '[0-9]{4}') THEN CAST(substr(high_school_grad_date, 1, 4) AS INTEGER) END AS hs_class,
  CASE WHEN regexp_full_match(trim(enrollment_begin), '[0-9]{8}') THEN try_strptime(trim(enrollment_begin), '%Y%m%d')::DATE END AS begin_date, CASE WHEN regexp_full_match(trim(enrollment_end), '[0-9]{8}') THEN try_strptime(trim(enrollment_end), '%Y%m%d')::DATE END AS end_date, CASE WHEN regexp_full_match(trim(graduation_date), '[0-9]{8}') THEN try_strptime(trim(graduation_date), '%Y%m%d')::DATE END AS award_date,
  CASE WHEN enrollment_begin IS NULL OR trim(enrollment_begin) = '' THEN CASE WHEN regexp_full_match(trim(graduation_date), '[0-9]{8}') THEN try_strptime(trim(graduation_date), '%Y%m%d')::DATE END ELSE CASE WHEN regexp_full_match(trim(enrollment_begin), '[0-9]{8}') THEN try_strptime(trim(enrollment_begin), '%Y%m%d')::DATE END END AS event_start,
  CASE WHEN enrollment_begin IS NULL OR trim(enrollment_begin) = '' THEN CASE WHEN regexp_full_match(trim(graduation_date), '[0-9]{8}') THEN try_strptime(trim(graduation_date), '%Y%m%d')::DATE END ELSE CASE WHEN regexp_full_match(trim(enrollment_end), '[0-9]{8}') THEN try_strptime(trim(enrollment_end), '%Y%m%d')::DATE END END AS event_end,
  CASE WHEN regexp_full_match(college_code_branch, '[0-9]{6}-[0-9]{2}') THEN CAST(CAST(substr(college_code_branch,1,6) || substr(college_code_branch,8,2) AS BIGINT) AS VARCHAR) END AS branch_key,
  CASE WHEN regexp_full_match(college_code_branch, '[0-9]{6}-[0-9]{2}') THEN CAST(CAST(substr(college_code_branch,1,6) || '00' AS BIGINT) AS VARCHAR) END AS main_key
FROM enrollment_detail
