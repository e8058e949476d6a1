-- Entrants of two-year colleges who moved to a four-year college and graduated there.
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
each AS (SELECT account_id, a.name, a.x6_yr_transfer_rate__c AS rate,
  EXISTS (SELECT 1 FROM lines l WHERE l.sid = e.sid AND level = '4-year' AND l.b > entered AND l.b <= due) AS moved,
  EXISTS (SELECT 1 FROM lines l WHERE l.sid = e.sid AND level = '4-year' AND l.award <= due AND (degree_title IS NULL
    OR (degree_title NOT LIKE '%CERT%' AND (degree_title LIKE 'B%' OR degree_title = 'ACHELOR OF ARTS')))) AS done
  FROM entrants e JOIN crm_accounts a ON a.id = account_id
  WHERE seen >= due AND college_type__c IN ('Public, 2-year', 'Private not-for-profit, 2-year', 'Private for-profit, 2-year'))
SELECT account_id, name, count(*) AS entrants, count(*) FILTER (WHERE moved) AS transferred, count(*) FILTER (WHERE moved AND done) AS graduated,
  count(*) FILTER (WHERE moved) / count(*) AS transfer_rate,
  CASE WHEN count(*) FILTER (WHERE moved) > 0 THEN count(*) FILTER (WHERE moved AND done) / count(*) FILTER (WHERE moved) END AS success_rate,
  nullif(rate, 0) / 100 AS published_transfer FROM each GROUP BY account_id, name, rate
