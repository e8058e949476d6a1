-- CRM contacts without a student id that could be the students the import can't link.
WITH found AS (SELECT *, regexp_replace(your_unique_identifier, '_$', '') AS student_id FROM enrollment_detail WHERE record_found_y_n = 'Y' AND as_of = (SELECT max(as_of) FROM enrollment_detail)),
students AS (SELECT student_id, first_name, last_name, TRY_CAST(CASE WHEN regexp_full_match(left(high_school_grad_date, 4), '[0-9]{4}') THEN left(high_school_grad_date, 4) END AS INTEGER) AS hs_class,
    regexp_replace(upper(strip_accents(coalesce(first_name, '') || coalesce(last_name, ''))), '[^\p{L}]', '', 'g') AS name
  FROM found WHERE student_id NOT IN (SELECT network_student_id__c FROM crm_contacts WHERE trim(network_student_id__c) <> '')
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY extract_file DESC, line_no DESC) = 1),
free AS (SELECT id, hs_class__c, regexp_replace(upper(strip_accents(coalesce(firstname, '') || coalesce(lastname, ''))), '[^\p{L}]', '', 'g') AS name
  FROM crm_contacts WHERE coalesce(trim(network_student_id__c), '') = ''),
pairs AS (SELECT student_id, id FROM students s JOIN free f ON f.hs_class__c = s.hs_class AND levenshtein(s.name, f.name) <= 1)
SELECT s.student_id, s.first_name, s.last_name, s.hs_class, count(p.id) AS candidates,
  CASE WHEN count(p.id) = 1 AND (SELECT count(*) FROM pairs o WHERE o.id = max(p.id)) = 1 THEN max(p.id) END AS contact_id
FROM students s LEFT JOIN pairs p USING (student_id) GROUP BY ALL
