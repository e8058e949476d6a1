-- Students without an award whose last term ended more than 131 days before their newest extract.
WITH found AS (SELECT *, regexp_replace(your_unique_identifier, '_$', '') AS student_id FROM enrollment_detail WHERE record_found_y_n = 'Y'),
newest AS (SELECT f.* FROM found f JOIN (SELECT student_id, max(as_of) AS as_of FROM found GROUP BY 1) m USING (student_id, as_of)),
terms AS (SELECT *, CASE WHEN month(b) >= 8 THEN 'Semester 1 ' || (year(b) + 1) WHEN month(b) <= 6 THEN 'Semester 2 ' || year(b) ELSE 'Summer ' || year(b) END AS label
  FROM (SELECT student_id, as_of, college_code_branch, CASE WHEN regexp_full_match(trim(enrollment_begin), '[0-9]{8}') THEN try_strptime(trim(enrollment_begin), '%Y%m%d')::DATE END AS b,
    CASE WHEN regexp_full_match(trim(enrollment_end), '[0-9]{8}') THEN try_strptime(trim(enrollment_end), '%Y%m%d')::DATE END AS e FROM newest WHERE graduated = 'N')
  WHERE b IS NOT NULL AND e IS NOT NULL),
last AS (SELECT * FROM terms QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY e DESC, b DESC, college_code_branch DESC NULLS LAST) = 1),
people AS (SELECT network_student_id__c AS sid, max(id) AS contact_id, arg_max_null(high_school__c, id) AS high_school FROM crm_contacts GROUP BY 1)
SELECT t.student_id, t.as_of, min(t.b) AS first_begin, l.e AS last_end, CAST(t.as_of - l.e AS INTEGER) AS days_out, l.college_code_branch AS last_college,
  count(DISTINCT t.label) AS semesters, p.contact_id, p.high_school
FROM terms t JOIN last l USING (student_id) LEFT JOIN people p ON p.sid = t.student_id
WHERE t.as_of - l.e > 131 AND t.student_id NOT IN (SELECT student_id FROM newest WHERE graduated = 'Y') GROUP BY ALL
