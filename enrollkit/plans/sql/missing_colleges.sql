-- Codes of the newest extract unknown under both keys.
WITH l AS (SELECT * FROM (SELECT * FROM enrollment_detail WHERE as_of = (SELECT max(as_of) FROM enrollment_detail)) WHERE college_code_branch IS NOT NULL AND trim(college_code_branch) <> '' AND regexp_full_match(college_code_branch, '[0-9]{6}-[0-9]{2}')),
s AS (SELECT college_code_branch, arg_max_null(college_name, (extract_file, line_no)) AS college_name,
        arg_max_null(college_state, (extract_file, line_no)) AS college_state,
        arg_max_null(public_private, (extract_file, line_no)) AS public_private FROM l GROUP BY 1)
SELECT college_code_branch, CAST(CAST(substr(college_code_branch,1,6) || substr(college_code_branch,8,2) AS BIGINT) AS VARCHAR) AS opeid, '?' AS ncesid, college_name, college_state, public_private
FROM s WHERE CAST(CAST(substr(college_code_branch,1,6) || substr(college_code_branch,8,2) AS BIGINT) AS VARCHAR) NOT IN (SELECT opeid FROM college_list)
  AND CAST(CAST(substr(college_code_branch,1,6) || '00' AS BIGINT) AS VARCHAR) NOT IN (SELECT opeid FROM college_list)
