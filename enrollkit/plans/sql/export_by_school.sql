-- Contacts with a folder-safe school name.
SELECT id, high_school__c, lastname, firstname, CASE WHEN high_school__c IS NULL THEN 'Unknown' ELSE regexp_replace(high_school__c, '[^A-Za-z0-9_-]', '_', 'g') END AS part_name FROM crm_contacts
