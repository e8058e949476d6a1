-- The clearinghouse request file of recent graduates.
SELECT 'PD3' AS record_type, 'NO SSN' AS ssn, coalesce(h.legal_first_name, h.first_name) AS first_name,
  coalesce(h.legal_middle_name, h.middle_name) AS middle_name, coalesce(h.legal_last_name, h.last_name) AS last_name,
  CAST(NULL AS VARCHAR) AS name_suffix, h.last_name AS previous_last_name, h.first_name AS previous_first_name,
  strftime(h.birth_date, '%Y%m%d') AS birth_date, CAST(g.student_id AS VARCHAR) AS student_id, 'Regular Diploma' AS diploma_type,
  strftime(g.graduation_date, '%Y%m%d') AS graduation_date, 'N' AS col13, s.site_name, s.ceeb_code,
  CASE WHEN h.gender = 'X' THEN NULL ELSE h.gender END AS gender, CASE h.federal_race WHEN 'American Indian or Alaska Native' THEN 'AM' WHEN 'Asian' THEN 'AS' WHEN 'Black or African American' THEN 'BL' WHEN 'Hispanic' THEN 'HI' WHEN 'Native Hawaiian or Other Pacific Islander' THEN 'PI' WHEN 'Two or More Races' THEN 'MU' WHEN 'White' THEN 'WH' END AS race_code,
  CASE WHEN h.is_sed THEN 'Y' ELSE 'N' END AS econ_disadvantaged,
  CAST(NULL AS VARCHAR) AS col19, CAST(NULL AS VARCHAR) AS col20, CAST(NULL AS VARCHAR) AS col21, CAST(NULL AS VARCHAR) AS col22,
  CASE WHEN h.is_ell THEN 'Y' ELSE 'N' END AS english_learner, CAST(NULL AS VARCHAR) AS col24, CAST(NULL AS VARCHAR) AS col25,
  CASE WHEN h.has_iep THEN 'Y' ELSE 'N' END AS disability, CAST(NULL AS VARCHAR) AS col27, 'ED' AS program_code
FROM (SELECT DISTINCT * FROM hs_graduates WHERE graduation_year >= 2022 - 7) g
LEFT JOIN student_history h ON h.student_id = g.student_id AND h.school_date = g.graduation_date
LEFT JOIN site_history s ON s.site_id = g.site_id AND s.academic_year = g.graduation_year
