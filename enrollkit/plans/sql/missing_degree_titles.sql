-- Titles of the newest extract absent from the degree lookup.
SELECT degree_title, CASE substr(degree_title, 1, 1) WHEN 'A' THEN 'Associate''s' WHEN 'B' THEN 'Bachelor''s' WHEN 'C' THEN 'Certificate' WHEN 'M' THEN 'Master''s' ELSE '?' END AS guess
FROM (SELECT DISTINCT degree_title FROM (SELECT * FROM enrollment_detail WHERE as_of = (SELECT max(as_of) FROM enrollment_detail)) WHERE degree_title IS NOT NULL AND trim(degree_title) <> '')
WHERE degree_title NOT IN (SELECT update_degree FROM degree_list)
