-- CRM contacts with those of one student merged into the one with the greatest id.
WITH person AS (SELECT *, CASE WHEN trim(network_student_id__c) <> '' THEN network_student_id__c END AS sid FROM crm_contacts),
heads AS (SELECT * FROM person p WHERE sid IS NULL OR NOT EXISTS (SELECT 1 FROM person o WHERE o.sid = p.sid AND o.id > p.id)),
owners AS (SELECT e.id, coalesce(h.id, e.student__c) AS owner FROM crm_enrollments e LEFT JOIN person p ON p.id = e.student__c LEFT JOIN heads h ON h.sid = p.sid)
SELECT s.id,
  coalesce(arg_max(p.lastname, p.id) FILTER (WHERE p.lastname IS NOT NULL AND p.lastname <> ''), any_value(s.lastname)) AS lastname,
  coalesce(arg_max(p.firstname, p.id) FILTER (WHERE p.firstname IS NOT NULL AND p.firstname <> ''), any_value(s.firstname)) AS firstname,
  coalesce(arg_max(p.ethnicity__c, p.id) FILTER (WHERE p.ethnicity__c IS NOT NULL AND p.ethnicity__c <> ''), any_value(s.ethnicity__c)) AS ethnicity__c,
  coalesce(arg_max(p.first_generation_college_student__c, p.id) FILTER (WHERE p.first_generation_college_student__c IS NOT NULL AND p.first_generation_college_student__c <> ''), any_value(s.first_generation_college_student__c)) AS first_generation_college_student__c,
  coalesce(arg_max(p.low_income__c, p.id) FILTER (WHERE p.low_income__c IS NOT NULL AND p.low_income__c <> ''), any_value(s.low_income__c)) AS low_income__c,
  coalesce(arg_max(p.gender__c, p.id) FILTER (WHERE p.gender__c IS NOT NULL AND p.gender__c <> ''), any_value(s.gender__c)) AS gender__c,
  coalesce(arg_max(p.highest_act_score__c, p.id) FILTER (WHERE p.highest_act_score__c IS NOT NULL), any_value(s.highest_act_score__c)) AS highest_act_score__c,
  coalesce(arg_max(p.hs_final_gpa__c, p.id) FILTER (WHERE p.hs_final_gpa__c IS NOT NULL), any_value(s.hs_final_gpa__c)) AS hs_final_gpa__c,
  coalesce(arg_max(p.hs_class__c, p.id) FILTER (WHERE p.hs_class__c IS NOT NULL), any_value(s.hs_class__c)) AS hs_class__c,
  coalesce(arg_max(p.network_student_id__c, p.id) FILTER (WHERE p.network_student_id__c IS NOT NULL AND p.network_student_id__c <> ''), any_value(s.network_student_id__c)) AS network_student_id__c,
  coalesce(arg_max(p.special_education__c, p.id) FILTER (WHERE p.special_education__c IS NOT NULL AND p.special_education__c <> ''), any_value(s.special_education__c)) AS special_education__c,
  coalesce(arg_max(p.high_school__c, p.id) FILTER (WHERE p.high_school__c IS NOT NULL AND p.high_school__c <> ''), any_value(s.high_school__c)) AS high_school__c,
  coalesce(arg_max(p.currently_enrolled_at__c, p.id) FILTER (WHERE p.currently_enrolled_at__c IS NOT NULL AND p.currently_enrolled_at__c <> ''), any_value(s.currently_enrolled_at__c)) AS currently_enrolled_at__c,
  count(*) AS merged_contacts, (SELECT count(*) FROM owners WHERE owner = s.id) AS enrollments
FROM heads s JOIN person p ON p.sid = s.sid OR p.id = s.id GROUP BY s.id
