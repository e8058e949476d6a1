-- Per extract file: lines, students and defect counts.
WITH keys AS (SELECT DISTINCT opeid FROM college_list),
lines AS (
  SELECT l.*,
    CASE WHEN regexp_full_match(college_code_branch, '[0-9]{6}-[0-9]{2}') THEN CAST(CAST(substr(college_code_branch,1,6) || substr(college_code_branch,8,2) AS BIGINT) AS VARCHAR) END AS bk,
    CASE WHEN regexp_full_match(college_code_branch, '[0-9]{6}-[0-9]{2}') THEN CAST(CAST(substr(college_code_branch,1,6) || '00' AS BIGINT) AS VARCHAR) END AS mk
  FROM enrollment_detail l)
SELECT extract_file, max(as_of) AS as_of, count(*) AS lines, count(DISTINCT your_unique_identifier) AS students,
  count(*) FILTER (WHERE record_found_y_n = 'N') AS not_found,
  count(*) FILTER (WHERE (trim(enrollment_begin) <> '' AND CASE WHEN regexp_full_match(trim(enrollment_begin), '[0-9]{8}') THEN try_strptime(trim(enrollment_begin), '%Y%m%d')::DATE END IS NULL) OR (trim(enrollment_end) <> '' AND CASE WHEN regexp_full_match(trim(enrollment_end), '[0-9]{8}') THEN try_strptime(trim(enrollment_end), '%Y%m%d')::DATE END IS NULL) OR (trim(graduation_date) <> '' AND CASE WHEN regexp_full_match(trim(graduation_date), '[0-9]{8}') THEN try_strptime(trim(graduation_date), '%Y%m%d')::DATE END IS NULL)) AS bad_dates,
  count(*) FILTER (WHERE graduated = 'N' AND (enrollment_status IS NULL OR enrollment_status = '')) AS blank_status,
  count(*) FILTER (WHERE college_code_branch IS NOT NULL AND trim(college_code_branch) <> ''
                   AND (bk IS NULL OR bk NOT IN (SELECT opeid FROM keys))
                   AND (mk IS NULL OR mk NOT IN (SELECT opeid FROM keys))) AS unknown_college
FROM lines GROUP BY extract_file
