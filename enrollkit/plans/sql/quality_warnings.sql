-- Warnings for badly formed CRM enrollments.
WITH j AS (SELECT e.*, e.degree_type__c AS d, a.college_type__c AS t,
  CASE WHEN a.college_type__c LIKE '%4%' THEN 'Bachelor''s' ELSE 'Associate''s or Certificate (TBD)' END AS x
  FROM crm_enrollments e LEFT JOIN crm_accounts a ON a.id = e.college__c),
p AS (SELECT id, concat_ws(', ',
  CASE WHEN (CASE WHEN t = 'Military Enlistment' THEN 'Employment'
  WHEN t IS NULL OR t = '' THEN d
  WHEN d = x THEN d
  WHEN d IS NULL OR d = '' THEN x
  WHEN x LIKE 'A%' AND NOT (d LIKE 'A%' OR d LIKE 'C%' OR d LIKE 'T%' OR d LIKE 'E%') THEN x
  ELSE d END) IS DISTINCT FROM d THEN 'Changed Degree Type from ' || CASE WHEN d IS NULL OR d = '' THEN '<blank>' ELSE d END || ' to ' || coalesce(CASE WHEN t = 'Military Enlistment' THEN 'Employment'
  WHEN t IS NULL OR t = '' THEN d
  WHEN d = x THEN d
  WHEN d IS NULL OR d = '' THEN x
  WHEN x LIKE 'A%' AND NOT (d LIKE 'A%' OR d LIKE 'C%' OR d LIKE 'T%' OR d LIKE 'E%') THEN x
  ELSE d END, '') END,
  CASE WHEN date_last_verified__c IS NULL THEN 'Missing Date Last Verified' END,
  CASE WHEN status__c IS NULL OR status__c = '' THEN 'Missing Status' END,
  CASE WHEN status__c = 'Matriculating' AND start_date__c < DATE '2024-08-20' THEN 'Matriculating enrollment set to start in the past (' || strftime(start_date__c, '%b %Y') || ')' END,
  CASE WHEN status__c = 'Matriculating' AND start_date__c IS NULL THEN 'Missing Start Date' END,
  CASE WHEN data_source__c IS NULL OR data_source__c = '' THEN 'Missing Data Source' END) AS w FROM j)
SELECT id, '<Warning>' || w AS warning FROM p WHERE w <> ''
