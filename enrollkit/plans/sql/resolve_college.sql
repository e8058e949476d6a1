-- Each college code mapped to a listed college, branch first then main campus.
WITH listed AS (SELECT opeid, arg_max_null(ncesid, line_no) AS ncesid, arg_max_null(name, line_no) AS name FROM college_list GROUP BY opeid),
codes AS (SELECT DISTINCT college_code_branch FROM enrollment_detail WHERE college_code_branch IS NOT NULL AND trim(college_code_branch) <> '' AND regexp_full_match(college_code_branch, '[0-9]{6}-[0-9]{2}')),
k AS (SELECT college_code_branch, CAST(CAST(substr(college_code_branch,1,6) || substr(college_code_branch,8,2) AS BIGINT) AS VARCHAR) AS branch_key, CAST(CAST(substr(college_code_branch,1,6) || '00' AS BIGINT) AS VARCHAR) AS main_key FROM codes)
SELECT k.college_code_branch, k.branch_key, k.main_key,
  CASE WHEN b.opeid IS NOT NULL THEN 'branch' WHEN m.opeid IS NOT NULL THEN 'main' END AS matched,
  CASE WHEN b.opeid IS NOT NULL THEN b.ncesid ELSE m.ncesid END AS ncesid,
  CASE WHEN b.opeid IS NOT NULL THEN b.name ELSE m.name END AS name
FROM k LEFT JOIN listed b ON b.opeid = k.branch_key LEFT JOIN listed m ON m.opeid = k.main_key
