-- Three feature variants per application.
SELECT application_id, 'none' AS baseline, gpa AS x1, act AS x2, y FROM admission_results
UNION ALL SELECT application_id, 'act25', gpa, act - act25, y FROM admission_results WHERE act25 IS NOT NULL
UNION ALL SELECT application_id, 'act50', gpa, act - act50, y FROM admission_results WHERE act50 IS NOT NULL
