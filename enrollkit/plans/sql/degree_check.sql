-- Sector-based correction of CRM degree types.
WITH j AS (SELECT e.id, e.degree_type__c AS d, a.college_type__c AS t,
  CASE WHEN a.college_type__c LIKE '%4%' THEN 'Bachelor''s' ELSE 'Associate''s or Certificate (TBD)' END AS x
  FROM crm_enrollments e LEFT JOIN crm_accounts a ON a.id = e.college__c)
SELECT id, d AS degree_type__c, t AS college_type__c, CASE WHEN t = 'Military Enlistment' THEN 'Employment'
  WHEN t IS NULL OR t = '' THEN d
  WHEN d = x THEN d
  WHEN d IS NULL OR d = '' THEN x
  WHEN x LIKE 'A%' AND NOT (d LIKE 'A%' OR d LIKE 'C%' OR d LIKE 'T%' OR d LIKE 'E%') THEN x
  ELSE d END AS checked, (CASE WHEN t = 'Military Enlistment' THEN 'Employment'
  WHEN t IS NULL OR t = '' THEN d
  WHEN d = x THEN d
  WHEN d IS NULL OR d = '' THEN x
  WHEN x LIKE 'A%' AND NOT (d LIKE 'A%' OR d LIKE 'C%' OR d LIKE 'T%' OR d LIKE 'E%') THEN x
  ELSE d END) IS DISTINCT FROM d AS changed FROM j
