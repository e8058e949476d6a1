-- Attending CRM enrollments per college.
SELECT a.id AS account_id, a.name, CASE WHEN a.college_type__c IN ('Public, 4-year or above', 'Private not-for-profit, 4-year or above', 'Private for-profit, 4-year or above') THEN '4 yr'
  WHEN a.college_type__c IN ('Public, 2-year', 'Private not-for-profit, 2-year', 'Private for-profit, 2-year') THEN '2 yr'
  WHEN a.college_type__c IN ('Private for-profit, less than 2-year', '< 2-year, Private for-profit', 'Non-accredited') THEN 'Trade'
  WHEN a.college_type__c IN ('Employment', 'Military Enlistment') THEN 'Employment' ELSE 'Unknown' END AS simple_type,
  count(*) AS records, count(DISTINCT e.student__c) AS students
FROM crm_enrollments e JOIN crm_accounts a ON a.id = e.college__c WHERE e.status__c = 'Attending' GROUP BY a.id, a.name, a.college_type__c
