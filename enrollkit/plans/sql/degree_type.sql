-- Warehouse degree class of each award title and level.
SELECT degree_title, _2_year_4_year, CASE WHEN degree_title LIKE '%CERT%' THEN 'Certificate'
  WHEN degree_title LIKE 'B%' OR degree_title = 'ACHELOR OF ARTS' THEN 'Bachelors'
  WHEN degree_title LIKE 'ASSO%' OR degree_title LIKE 'AA%' THEN 'Associates'
  WHEN degree_title LIKE 'MAST%' OR degree_title LIKE 'MB%' OR degree_title LIKE 'MS%' THEN 'Masters'
  WHEN degree_title LIKE 'JD%' THEN 'Juris Doctor (Law)'
  WHEN degree_title IS NULL AND _2_year_4_year = '4-year' THEN 'Bachelors'
  WHEN degree_title IS NULL AND _2_year_4_year = '2-year' THEN 'Associates'
  ELSE 'Some Other Post-Secondary Education' END AS degree_type
FROM (SELECT DISTINCT degree_title, _2_year_4_year FROM enrollment_detail WHERE graduated = 'Y')
