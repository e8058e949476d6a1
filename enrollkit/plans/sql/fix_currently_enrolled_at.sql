-- Recomputed current colleges per contact against the stored value.
WITH att AS (SELECT e.student__c AS id, count(*) AS n, list_sort(list(a.name) FILTER (WHERE a.name IS NOT NULL)) AS names
  FROM crm_enrollments e LEFT JOIN crm_accounts a ON a.id = e.college__c WHERE e.status__c = 'Attending' GROUP BY 1),
o AS (SELECT c.id, c.currently_enrolled_at__c, CAST(coalesce(att.n, 0) AS BIGINT) AS enrollment_count,
  CASE WHEN len(att.names) > 0 THEN array_to_string(att.names, '; ') END AS new_enrolled_at
  FROM crm_contacts c LEFT JOIN att ON att.id = c.id)
SELECT *, CASE WHEN new_enrolled_at IS NOT DISTINCT FROM currently_enrolled_at__c THEN 'NO CHANGE' ELSE 'CHANGE' END AS change_status FROM o
