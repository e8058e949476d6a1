-- Subgroup test of contacts and race codes of student records.
SELECT 'contact' AS source, id AS key, coalesce(ethnicity__c IN ('African American', 'Hispanic', 'Multicultural', 'Multi-Cultural', 'Native American', 'Pacific Islander'), false) AS is_aah, CAST(NULL AS VARCHAR) AS race_code FROM crm_contacts
UNION ALL
SELECT 'student', CAST(student_id AS VARCHAR) || '|' || strftime(school_date, '%Y-%m-%d'), CAST(NULL AS BOOLEAN), CASE any_value(federal_race) WHEN 'American Indian or Alaska Native' THEN 'AM' WHEN 'Asian' THEN 'AS' WHEN 'Black or African American' THEN 'BL' WHEN 'Hispanic' THEN 'HI' WHEN 'Native Hawaiian or Other Pacific Islander' THEN 'PI' WHEN 'Two or More Races' THEN 'MU' WHEN 'White' THEN 'WH' END
FROM student_history GROUP BY student_id, school_date
