-- Contacts of classes 2016-2019, their enrollments and the colleges those use.
WITH c AS (SELECT id FROM crm_contacts WHERE hs_class__c BETWEEN 2016 AND 2019),
e AS (SELECT id, college__c FROM crm_enrollments WHERE student__c IN (SELECT id FROM c))
SELECT 'crm_contacts' AS source_table, id FROM c
UNION ALL SELECT 'crm_enrollments', id FROM e
UNION ALL SELECT 'crm_accounts', id FROM crm_accounts WHERE id IN (SELECT college__c FROM e)
