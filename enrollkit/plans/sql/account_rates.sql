-- Account rates as fractions.
SELECT id, x1st_year_retention_rate__c / 100.0 AS retention, x6_yr_completion_rate__c / 100.0 AS completion,
  x6_yr_minority_completion_rate__c / 100.0 AS minority_completion, x6_yr_transfer_rate__c / 100.0 AS transfer,
  x6_yr_minority_transfer_rate__c / 100.0 AS minority_transfer FROM crm_accounts
