-- Persistence check dates of each contact through 2024-08-20.
WITH checks AS (
  SELECT id AS contact_id, CAST(i AS INTEGER) AS check_idx,
    CASE i % 3 WHEN 0 THEN make_date(hs_class__c + i // 3, 10, 15)
               WHEN 1 THEN make_date(hs_class__c + i // 3 + 1, 1, 20)
               ELSE make_date(hs_class__c + i // 3 + 1, 8, 31) END AS check_date,
    CAST(CASE WHEN i % 3 = 0 THEN 2 * (i // 3) + 1 ELSE 2 * (i // 3) + 2 END AS INTEGER) AS semester
  FROM crm_contacts, range(0, 200) r(i)
  WHERE hs_class__c IS NOT NULL
), dates AS (SELECT * FROM checks WHERE check_date <= DATE '2024-08-20')
SELECT * FROM dates
