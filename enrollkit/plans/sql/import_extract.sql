-- CRM-shaped spells of the newest extract with ids, status, departure type and degree type.
WITH RECURSIVE listed AS (SELECT opeid, arg_max_null(ncesid, line_no) AS ncesid FROM college_list GROUP BY opeid),
codes AS (SELECT DISTINCT college_code_branch FROM enrollment_detail WHERE college_code_branch IS NOT NULL AND trim(college_code_branch) <> '' AND regexp_full_match(college_code_branch, '[0-9]{6}-[0-9]{2}')),
resolved AS (SELECT c.college_code_branch, CASE WHEN b.opeid IS NOT NULL THEN b.ncesid ELSE m.ncesid END AS ncesid
  FROM codes c LEFT JOIN listed b ON b.opeid = CAST(CAST(substr(c.college_code_branch,1,6) || substr(c.college_code_branch,8,2) AS BIGINT) AS VARCHAR) LEFT JOIN listed m ON m.opeid = CAST(CAST(substr(c.college_code_branch,1,6) || '00' AS BIGINT) AS VARCHAR)),
newest AS (SELECT * FROM (SELECT *, bool_or(record_found_y_n = 'Y') OVER (PARTITION BY as_of, your_unique_identifier) AS q
  FROM enrollment_detail WHERE as_of = (SELECT max(as_of) FROM enrollment_detail)) WHERE q AND record_found_y_n IS DISTINCT FROM 'N'),
lines AS (
  SELECT l.extract_file, l.line_no, l.as_of, substr(l.your_unique_identifier, 1, length(l.your_unique_identifier) - 1) AS student_id,
    coalesce(r.ncesid, l.college_code_branch) AS college, l.graduated, l.enrollment_status, l.degree_title, l._2_year_4_year, l.major, l.first_name, l.last_name, l.high_school_grad_date, l.college_name, r.ncesid,
    CASE WHEN l.graduated = 'Y' THEN CASE WHEN regexp_full_match(trim(l.graduation_date), '[0-9]{8}') THEN try_strptime(trim(l.graduation_date), '%Y%m%d')::DATE END WHEN l.graduated = 'N' THEN CASE WHEN regexp_full_match(trim(l.enrollment_begin), '[0-9]{8}') THEN try_strptime(trim(l.enrollment_begin), '%Y%m%d')::DATE END END AS "begin",
    CASE WHEN l.graduated = 'Y' THEN CASE WHEN regexp_full_match(trim(l.graduation_date), '[0-9]{8}') THEN try_strptime(trim(l.graduation_date), '%Y%m%d')::DATE END WHEN l.graduated = 'N' THEN CASE WHEN regexp_full_match(trim(l.enrollment_end), '[0-9]{8}') THEN try_strptime(trim(l.enrollment_end), '%Y%m%d')::DATE END END AS "end"
  FROM newest l LEFT JOIN resolved r ON r.college_code_branch = l.college_code_branch
  WHERE l.record_found_y_n = 'Y' AND l.college_code_branch IS NOT NULL AND trim(l.college_code_branch) <> ''),
dated AS (SELECT * FROM lines WHERE "begin" IS NOT NULL AND "end" IS NOT NULL),
prev AS (SELECT *, lag("end") OVER p AS pe, lag(graduated) OVER p AS pg FROM dated
  WINDOW p AS (PARTITION BY as_of, student_id, college ORDER BY "begin", extract_file, line_no)),
numbered AS (SELECT *, CAST(sum(CASE WHEN pe IS NULL OR date_diff('day', pe, "begin") > 131 OR (pg = 'Y' AND graduated IS DISTINCT FROM 'Y') THEN 1 ELSE 0 END)
  OVER (PARTITION BY as_of, student_id, college ORDER BY "begin", extract_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell_no FROM prev),
spells AS (
  SELECT as_of, student_id, college, spell_no, min("begin") AS start_date, max("end") AS end_date, max(graduated) AS graduated,
    max(CASE WHEN trim(degree_title) <> '' THEN degree_title END) AS degree_title, max(enrollment_status) AS status_code,
    arg_max_null(enrollment_status, ("begin", extract_file, line_no)) AS last_code,
    arg_min_null(_2_year_4_year, ("begin", extract_file, line_no)) AS first_level,
    arg_min_null(first_name, ("begin", extract_file, line_no)) AS first_name,
    arg_min_null(last_name, ("begin", extract_file, line_no)) AS last_name,
    arg_min_null(high_school_grad_date, ("begin", extract_file, line_no)) AS hs_date,
    arg_min_null(college_name, ("begin", extract_file, line_no)) AS college_name,
    arg_min_null(ncesid, ("begin", extract_file, line_no)) AS ncesid,
    max(major) AS major
  FROM numbered GROUP BY ALL),
lookup AS (SELECT update_degree, arg_max_null(degree_type, line_no) AS listed_type FROM degree_list GROUP BY 1),
status AS (SELECT s.*, CASE WHEN graduated = 'Y' THEN 'Graduated' WHEN last_code = 'W' OR date_diff('day', end_date, as_of) > 131 THEN 'T/W' ELSE 'Attending' END AS status,
    CASE WHEN degree_title IS NULL THEN CASE WHEN first_level LIKE '4%' THEN 'Bachelor''s' ELSE 'Associate''s or Certificate (TBD)' END ELSE k.listed_type END AS degree_type
  FROM spells s LEFT JOIN lookup k ON k.update_degree = s.degree_title),
ordered AS (SELECT student_id, college, spell_no, start_date, end_date, status, as_of, first_name, last_name, hs_date,
    college_name, ncesid, degree_type, degree_title, major, status_code,
    row_number() OVER (PARTITION BY student_id ORDER BY start_date, college, spell_no) AS rn,
    lead(start_date) OVER (PARTITION BY student_id ORDER BY start_date, college, spell_no) AS next_start
  FROM status),
walk AS (
  SELECT o.*, CASE WHEN o.start_date > DATE '1901-01-01' THEN o.end_date ELSE DATE '1901-01-01' END AS anchor FROM ordered o WHERE rn = 1
  UNION ALL
  SELECT o.*, CASE WHEN o.start_date > w.anchor THEN o.end_date ELSE w.anchor END FROM walk w JOIN ordered o ON o.student_id = w.student_id AND o.rn = w.rn + 1),
con AS (SELECT network_student_id__c AS sid, max(id) AS contact_id FROM crm_contacts WHERE trim(network_student_id__c) <> '' GROUP BY 1),
acc AS (SELECT ncesid__c AS nces, max(id) AS account_id FROM crm_accounts WHERE trim(ncesid__c) <> '' GROUP BY 1),
final AS (SELECT *, CASE WHEN status = 'T/W' THEN CASE WHEN (next_start IS NULL OR date_diff('day', end_date, next_start) > 131) AND end_date >= anchor THEN 'Withdrew' ELSE 'Transferred out' END ELSE status END AS final_status FROM walk)
SELECT f.student_id, array_to_string(list_transform(range(1, length(f.last_name) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(f.last_name, i - 1, 1), '\p{L}') THEN upper(substr(f.last_name, i, 1)) ELSE lower(substr(f.last_name, i, 1)) END), '') AS last_name, array_to_string(list_transform(range(1, length(f.first_name) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(f.first_name, i - 1, 1), '\p{L}') THEN upper(substr(f.first_name, i, 1)) ELSE lower(substr(f.first_name, i, 1)) END), '') AS first_name,
  substr(f.hs_date, 1, 4) AS hs_class, f.college AS college_nces_id, f.college_name,
  coalesce(con.contact_id, 'N/A') AS student__c, coalesce(acc.account_id, 'N/A') AS college__c,
  f.start_date AS start_date__c, CASE WHEN f.final_status <> 'Attending' THEN f.end_date END AS end_date__c,
  f.final_status AS status__c, f.degree_type AS degree_type__c, 'NSC' AS data_source__c, f.as_of AS date_last_verified__c,
  f.degree_title AS degree_text__c, f.major AS major_text__c, f.status_code AS enrollment_status__c
FROM final f LEFT JOIN con ON con.sid = f.student_id LEFT JOIN acc ON acc.nces = f.ncesid
