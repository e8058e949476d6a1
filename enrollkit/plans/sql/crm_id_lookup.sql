-- CRM contact and account ids of each student and college code of the newest extract.
WITH listed AS (SELECT opeid, arg_max_null(ncesid, line_no) AS ncesid FROM college_list GROUP BY opeid),
codes AS (SELECT DISTINCT college_code_branch FROM enrollment_detail WHERE college_code_branch IS NOT NULL AND trim(college_code_branch) <> '' AND regexp_full_match(college_code_branch, '[0-9]{6}-[0-9]{2}')),
resolved AS (SELECT c.college_code_branch, CASE WHEN b.opeid IS NOT NULL THEN b.ncesid ELSE m.ncesid END AS ncesid
  FROM codes c LEFT JOIN listed b ON b.opeid = CAST(CAST(substr(c.college_code_branch,1,6) || substr(c.college_code_branch,8,2) AS BIGINT) AS VARCHAR) LEFT JOIN listed m ON m.opeid = CAST(CAST(substr(c.college_code_branch,1,6) || '00' AS BIGINT) AS VARCHAR)),
pairs AS (SELECT DISTINCT CASE WHEN your_unique_identifier LIKE '%\_' ESCAPE '\' THEN substr(your_unique_identifier, 1, length(your_unique_identifier) - 1) ELSE your_unique_identifier END AS student_id, college_code_branch FROM enrollment_detail
  WHERE record_found_y_n = 'Y' AND as_of = (SELECT max(as_of) FROM enrollment_detail)),
con AS (SELECT network_student_id__c AS sid, max(id) AS contact_id FROM crm_contacts WHERE trim(network_student_id__c) <> '' GROUP BY 1),
acc AS (SELECT ncesid__c AS nces, max(id) AS account_id FROM crm_accounts WHERE trim(ncesid__c) <> '' GROUP BY 1)
SELECT p.student_id, p.college_code_branch, coalesce(con.contact_id, 'N/A') AS contact_id, r.ncesid, coalesce(acc.account_id, 'N/A') AS account_id
FROM pairs p LEFT JOIN con ON con.sid = p.student_id LEFT JOIN resolved r ON r.college_code_branch = p.college_code_branch LEFT JOIN acc ON acc.nces = r.ncesid
