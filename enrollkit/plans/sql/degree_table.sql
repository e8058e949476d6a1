-- Degrees earned per student, college and title, with graduate attributes.
WITH a AS (SELECT TRY_CAST(CASE WHEN your_unique_identifier LIKE '%\_' ESCAPE '\' THEN substr(your_unique_identifier, 1, length(your_unique_identifier) - 1) ELSE your_unique_identifier END AS BIGINT) AS student_id, college_code_branch, degree_title, max(college_name) AS college_name,
    max(_2_year_4_year) AS _2_year_4_year, max(major) AS major, max(CASE WHEN regexp_full_match(trim(graduation_date), '[0-9]{8}') THEN try_strptime(trim(graduation_date), '%Y%m%d')::DATE END) AS graduation_date
  FROM enrollment_detail WHERE graduated = 'Y' GROUP BY ALL),
k AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY student_id, college_code_branch) AS n FROM a)
  WHERE NOT (degree_title IS NULL AND major IS NULL AND n > 1)),
info AS (SELECT g.student_id, g.graduation_year, g.site_short_name, h.gender, h.federal_race
  FROM (SELECT DISTINCT * FROM hs_graduates) g JOIN student_history h ON h.student_id = g.student_id AND h.school_date = g.graduation_date)
SELECT k.student_id, college_code_branch, degree_title, college_name, _2_year_4_year, major, graduation_date,
  CASE WHEN degree_title LIKE '%CERT%' THEN 'Certificate'
  WHEN degree_title LIKE 'B%' OR degree_title = 'ACHELOR OF ARTS' THEN 'Bachelors'
  WHEN degree_title LIKE 'ASSO%' OR degree_title LIKE 'AA%' THEN 'Associates'
  WHEN degree_title LIKE 'MAST%' OR degree_title LIKE 'MB%' OR degree_title LIKE 'MS%' THEN 'Masters'
  WHEN degree_title LIKE 'JD%' THEN 'Juris Doctor (Law)'
  WHEN degree_title IS NULL AND _2_year_4_year = '4-year' THEN 'Bachelors'
  WHEN degree_title IS NULL AND _2_year_4_year = '2-year' THEN 'Associates'
  ELSE 'Some Other Post-Secondary Education' END AS degree_type, info.graduation_year, info.site_short_name, info.gender, info.federal_race
FROM k JOIN info ON info.student_id = k.student_id
