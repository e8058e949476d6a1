-- Days from high-school graduation to the first bachelor's award.
WITH a AS (
  SELECT CASE WHEN your_unique_identifier LIKE '%\_' ESCAPE '\' THEN substr(your_unique_identifier, 1, length(your_unique_identifier) - 1) ELSE your_unique_identifier END AS sid, CASE WHEN regexp_full_match(trim(graduation_date), '[0-9]{8}') THEN try_strptime(trim(graduation_date), '%Y%m%d')::DATE END AS g, college_code_branch
  FROM enrollment_detail WHERE graduated = 'Y' AND CASE WHEN degree_title LIKE '%CERT%' THEN 'Certificate'
  WHEN degree_title LIKE 'B%' OR degree_title = 'ACHELOR OF ARTS' THEN 'Bachelors'
  WHEN degree_title LIKE 'ASSO%' OR degree_title LIKE 'AA%' THEN 'Associates'
  WHEN degree_title LIKE 'MAST%' OR degree_title LIKE 'MB%' OR degree_title LIKE 'MS%' THEN 'Masters'
  WHEN degree_title LIKE 'JD%' THEN 'Juris Doctor (Law)'
  WHEN degree_title IS NULL AND _2_year_4_year = '4-year' THEN 'Bachelors'
  WHEN degree_title IS NULL AND _2_year_4_year = '2-year' THEN 'Associates'
  ELSE 'Some Other Post-Secondary Education' END = 'Bachelors'),
f AS (SELECT sid, min(g) AS first_bachelor FROM a WHERE g IS NOT NULL GROUP BY sid),
c AS (SELECT f.sid, f.first_bachelor, min(a.college_code_branch) AS code FROM f JOIN a ON a.sid = f.sid AND a.g = f.first_bachelor GROUP BY ALL),
h AS (SELECT CASE WHEN your_unique_identifier LIKE '%\_' ESCAPE '\' THEN substr(your_unique_identifier, 1, length(your_unique_identifier) - 1) ELSE your_unique_identifier END AS sid, min(CASE WHEN regexp_full_match(trim(high_school_grad_date), '[0-9]{8}') THEN try_strptime(trim(high_school_grad_date), '%Y%m%d')::DATE END) AS hs FROM enrollment_detail GROUP BY 1)
SELECT c.sid AS student_id, first_bachelor, code AS college_code_branch, h.hs AS hs_grad,
  CAST(date_diff('day', h.hs, first_bachelor) AS INTEGER) AS days
FROM c LEFT JOIN h ON h.sid = c.sid
