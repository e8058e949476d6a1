-- Covering enrollments per contact and check date.
WITH checks AS (
  SELECT id AS contact_id, CAST(i AS INTEGER) AS check_idx,
    CASE i % 3 WHEN 0 THEN make_date(hs_class__c + i // 3, 10, 15)
               WHEN 1 THEN make_date(hs_class__c + i // 3 + 1, 1, 20)
               ELSE make_date(hs_class__c + i // 3 + 1, 8, 31) END AS check_date,
    CAST(CASE WHEN i % 3 = 0 THEN 2 * (i // 3) + 1 ELSE 2 * (i // 3) + 2 END AS INTEGER) AS semester
  FROM crm_contacts, range(0, 200) r(i)
  WHERE hs_class__c IS NOT NULL
), dates AS (SELECT * FROM checks WHERE check_date <= DATE '2024-08-20'),
e AS (SELECT id, student__c, college__c, start_date__c, end_date__c, CASE WHEN degree_type__c IN ('Certificate', 'Trade/Vocational') THEN 'trade'
  WHEN degree_type__c IN ('Associate''s', 'Associate''s or Certificate (TBD)') THEN 'two_year'
  WHEN degree_type__c = 'Bachelor''s' THEN 'four_year' WHEN degree_type__c = 'Master''s' THEN 'masters' END AS tier FROM crm_enrollments
      WHERE status__c IN ('Attending', 'Graduated', 'Withdrew', 'Transferred out') AND start_date__c IS NOT NULL)
SELECT d.contact_id, d.check_idx, d.check_date, CAST(count(e.id) AS INTEGER) AS enrolled_count, arg_max_null(college__c, id) FILTER (WHERE tier = 'trade') AS trade, arg_max_null(college__c, id) FILTER (WHERE tier = 'two_year') AS two_year, arg_max_null(college__c, id) FILTER (WHERE tier = 'four_year') AS four_year, arg_max_null(college__c, id) FILTER (WHERE tier = 'masters') AS masters
FROM dates d LEFT JOIN e ON e.student__c = d.contact_id AND e.start_date__c <= d.check_date
  AND (e.end_date__c IS NULL OR d.check_date <= e.end_date__c)
GROUP BY d.contact_id, d.check_idx, d.check_date
