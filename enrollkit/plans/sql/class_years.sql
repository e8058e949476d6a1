-- Class years per high school.
SELECT high_school__c, list_sort(list(DISTINCT hs_class__c)) AS classes, min(hs_class__c) AS min_class, max(hs_class__c) AS max_class, count(*) AS contacts
FROM crm_contacts WHERE hs_class__c IS NOT NULL GROUP BY high_school__c
