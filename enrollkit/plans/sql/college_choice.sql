-- The best college that admitted each student and the best one attended in the first fall.
WITH rated AS (SELECT id, name, nullif(x6_yr_completion_rate__c, 0) / 100 AS rate FROM crm_accounts),
named AS (SELECT * FROM rated r WHERE NOT EXISTS (SELECT 1 FROM rated o WHERE o.name = r.name AND o.id > r.id)),
admissions AS (SELECT DISTINCT student_id, n.id, n.rate FROM admission_results JOIN named n ON n.name = college WHERE y = 1 AND n.rate IS NOT NULL),
best AS (SELECT *, count(*) OVER (PARTITION BY student_id) AS admitted FROM admissions QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY rate DESC, id DESC) = 1),
there AS (SELECT c.network_student_id__c AS sid, e.college__c AS id, r.rate FROM crm_contacts c JOIN crm_enrollments e ON e.student__c = c.id LEFT JOIN rated r ON r.id = e.college__c
  WHERE make_date(c.hs_class__c, 10, 15) BETWEEN e.start_date__c AND coalesce(e.end_date__c, DATE '9999-01-01') AND make_date(c.hs_class__c, 10, 15) <= DATE '2024-08-20'
    AND e.status__c IN ('Attending', 'Graduated', 'Withdrew', 'Transferred out') AND e.college__c IS NOT NULL
    AND e.degree_type__c IN ('Associate''s', 'Associate''s or Certificate (TBD)', 'Bachelor''s')
  QUALIFY row_number() OVER (PARTITION BY sid ORDER BY r.rate DESC NULLS LAST, e.college__c DESC) = 1)
SELECT b.student_id, admitted, b.id AS best_college, b.rate AS best_rate, t.id AS attended_college, t.rate AS attended_rate, b.rate - t.rate AS gap
FROM best b LEFT JOIN there t ON t.sid = CAST(b.student_id AS VARCHAR)
