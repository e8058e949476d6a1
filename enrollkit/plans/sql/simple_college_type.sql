-- Simple sector type of each account.
SELECT id, college_type__c, CASE WHEN college_type__c IN ('Public, 4-year or above', 'Private not-for-profit, 4-year or above', 'Private for-profit, 4-year or above') THEN '4 yr'
  WHEN college_type__c IN ('Public, 2-year', 'Private not-for-profit, 2-year', 'Private for-profit, 2-year') THEN '2 yr'
  WHEN college_type__c IN ('Private for-profit, less than 2-year', '< 2-year, Private for-profit', 'Non-accredited') THEN 'Trade'
  WHEN college_type__c IN ('Employment', 'Military Enlistment') THEN 'Employment' ELSE 'Unknown' END AS simple_type
FROM crm_accounts
