-- CRM degree type of each award title, level and graduated flag.
SELECT degree_title, _2_year_4_year, graduated,
  CASE WHEN graduated = 'Y' AND _2_year_4_year = '4-year' AND NOT coalesce(degree_title LIKE 'JD%' OR degree_title LIKE 'MB%' OR degree_title LIKE 'MS%' OR degree_title LIKE 'MAST%' OR degree_title LIKE 'CERT%' OR degree_title LIKE 'ASSO%', false) THEN 'Bachelors'
       WHEN graduated = 'Y' AND _2_year_4_year = '2-year' AND NOT coalesce(degree_title LIKE 'CERT%', false) THEN 'Associates'
       WHEN degree_title LIKE 'B%' THEN 'Bachelors'
       WHEN degree_title LIKE 'CERT%' THEN 'Certificate'
       WHEN degree_title LIKE 'ASSO%' THEN 'Associates'
       WHEN degree_title LIKE 'MAST%' OR degree_title LIKE 'MB%' OR degree_title LIKE 'MS%' THEN 'Masters'
       WHEN degree_title LIKE 'JD%' THEN 'Juris Doctor (Law)'
       ELSE '' END AS degree_type
FROM (SELECT DISTINCT degree_title, _2_year_4_year, graduated FROM enrollment_detail WHERE record_found_y_n = 'Y')
