-- Return and graduation of each college's entrants beside its published rates.
WITH listed AS (SELECT opeid, arg_max_null(ncesid, line_no) AS ncesid FROM college_list GROUP BY opeid),
codes AS (SELECT DISTINCT college_code_branch AS code FROM enrollment_detail WHERE regexp_full_match(college_code_branch, '[0-9]{6}-[0-9]{2}')),
acc AS (SELECT ncesid__c AS nces, max(id) AS account_id FROM crm_accounts WHERE trim(ncesid__c) <> '' GROUP BY 1),
owner AS (SELECT c.code, acc.account_id FROM codes c LEFT JOIN listed b ON b.opeid = CAST(CAST(replace(c.code, '-', '') AS BIGINT) AS VARCHAR)
  LEFT JOIN listed m ON m.opeid = CAST(CAST(substr(c.code, 1, 6) || '00' AS BIGINT) AS VARCHAR) JOIN acc ON acc.nces = CASE WHEN b.opeid IS NOT NULL THEN b.ncesid ELSE m.ncesid END),
lines AS (SELECT regexp_replace(your_unique_identifier, '_$', '') AS sid, as_of, account_id, _2_year_4_year AS level, degree_title,
    CASE WHEN graduated = 'N' AND regexp_full_match(trim(enrollment_begin), '[0-9]{8}') THEN try_strptime(trim(enrollment_begin), '%Y%m%d')::DATE END AS b,
    CASE WHEN graduated = 'Y' AND regexp_full_match(trim(graduation_date), '[0-9]{8}') THEN try_strptime(trim(graduation_date), '%Y%m%d')::DATE END AS award
  FROM enrollment_detail LEFT JOIN owner ON code = college_code_branch WHERE record_found_y_n = 'Y'),
students AS (SELECT sid, min(b) AS entered, max(as_of) AS seen FROM lines GROUP BY sid),
entrants AS (SELECT DISTINCT account_id, l.sid, entered, seen, CAST(year(entered) AS INTEGER) AS y, make_date(year(entered) + 6, 8, 31) AS due
  FROM lines l JOIN students s ON s.sid = l.sid AND l.b = s.entered WHERE account_id IS NOT NULL AND month(entered) >= 8),
each AS (SELECT account_id,
  CASE WHEN seen >= make_date(y + 1, 12, 31) THEN EXISTS (SELECT 1 FROM lines l WHERE l.sid = e.sid AND l.account_id = e.account_id AND l.b BETWEEN make_date(y + 1, 8, 1) AND make_date(y + 1, 12, 31)) END AS back,
  CASE WHEN seen >= due THEN EXISTS (SELECT 1 FROM lines l WHERE l.sid = e.sid AND l.account_id = e.account_id AND l.award <= due) END AS done FROM entrants e)
SELECT account_id, a.name, count(*) AS entrants, count(back) AS retention_base, avg(CAST(back AS INTEGER)) AS retention,
  nullif(a.x1st_year_retention_rate__c, 0) / 100 AS published_retention, count(done) AS graduation_base, avg(CAST(done AS INTEGER)) AS graduation,
  nullif(a.x6_yr_completion_rate__c, 0) / 100 AS published_graduation
FROM each JOIN crm_accounts a ON a.id = account_id GROUP BY ALL
