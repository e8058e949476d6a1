-- Who is known in the extract, the CRM and the graduate list.
WITH ids AS (
  SELECT trim(CASE WHEN your_unique_identifier LIKE '%\_' ESCAPE '\' THEN substr(your_unique_identifier, 1, length(your_unique_identifier) - 1) ELSE your_unique_identifier END) AS id, true AS ie, record_found_y_n = 'Y' AS f, 0 AS c, false AS ig FROM enrollment_detail
  UNION ALL SELECT trim(network_student_id__c), false, false, 1, false FROM crm_contacts
  UNION ALL SELECT trim(CAST(student_id AS VARCHAR)), false, false, 0, true FROM hs_graduates)
SELECT id AS student_id, bool_or(ie) AS in_extract, coalesce(bool_or(f), false) AS found, CAST(sum(c) AS BIGINT) AS contacts, bool_or(ig) AS in_graduates
FROM ids WHERE id IS NOT NULL GROUP BY id
