-- Seventeen-column warehouse spell table per extract.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(enrollment_begin), '[0-9]{8}') THEN try_strptime(trim(enrollment_begin), '%Y%m%d')::DATE END AS b,
    CASE WHEN regexp_full_match(trim(enrollment_end), '[0-9]{8}') THEN try_strptime(trim(enrollment_end), '%Y%m%d')::DATE END AS e,
    CASE WHEN regexp_full_match(trim(graduation_date), '[0-9]{8}') THEN try_strptime(trim(graduation_date), '%Y%m%d')::DATE END AS g
  FROM enrollment_detail
  WHERE record_found_y_n = 'Y' AND college_code_branch IS NOT NULL AND trim(college_code_branch) <> ''
), lines AS (
  SELECT extract_file, line_no, as_of,
    substr(your_unique_identifier, 1, length(your_unique_identifier) - 1) AS student_id,
    college_name, college_code_branch, enrollment_status, major, graduated,
    your_unique_identifier, public_private, _2_year_4_year, degree_title,
    CASE WHEN graduated = 'Y' THEN g WHEN graduated = 'N' THEN b END AS "begin",
    CASE WHEN graduated = 'Y' THEN g WHEN graduated = 'N' THEN e END AS "end"
  FROM parsed
), dated AS (
  SELECT * FROM lines WHERE "begin" IS NOT NULL AND "end" IS NOT NULL
), prev AS (
  SELECT *, lag("end") OVER (PARTITION BY as_of, student_id, college_name
                            ORDER BY "end", "begin", extract_file, line_no) AS previous_end
  FROM dated
), island_lines AS (
  SELECT *,
    CAST(sum(CASE WHEN date_diff('day', previous_end, "begin") >= 131 THEN 1 ELSE 0 END)
         OVER (PARTITION BY as_of, student_id, college_name ORDER BY "begin", "end", extract_file, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS island_no
  FROM prev
), islands AS (
  SELECT as_of, student_id, college_code_branch, island_no,
    min("begin") AS start, max("end") AS "end", count(*) AS n_lines,
    bool_or(graduated = 'Y') AS graduated,
    arg_max_null(enrollment_status, ("end", "begin", extract_file, line_no)) AS code,
    arg_max_null(major, ("end", "begin", extract_file, line_no)) AS major,
    max(("end", "begin", extract_file, line_no)) AS latest_key,
    arg_max_null(extract_file, ("end", "begin", extract_file, line_no)) AS latest_file,
    arg_max_null(line_no, ("end", "begin", extract_file, line_no)) AS latest_line,
    min(previous_end) AS previous_end,
    max(your_unique_identifier) AS uid, max(college_name) AS college_name,
    max(public_private) AS public_private, max(_2_year_4_year) AS level,
    max(degree_title) AS degree_title
  FROM island_lines
  GROUP BY ALL
), island_runs AS (
  SELECT *,
    CASE WHEN lag("end") OVER w IS NOT NULL AND lag("end") OVER w BETWEEN start AND "end" THEN 0 ELSE 1 END AS opens
  FROM islands
  WINDOW w AS (PARTITION BY as_of, student_id, college_code_branch ORDER BY start, "end", island_no)
), island_spells AS (
  SELECT *, sum(opens) OVER (PARTITION BY as_of, student_id, college_code_branch ORDER BY start, "end", island_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell_no
  FROM island_runs
), spells AS (
  SELECT as_of, student_id, college_code_branch,
    min(start) AS start_date, max("end") AS end_date, CAST(count(*) AS INTEGER) AS islands,
    CAST(sum(n_lines) AS BIGINT) AS lines,
    arg_min_null(island_no, (start, "end", island_no)) AS first_island_no,
    arg_max_null(major, (start, "end", island_no)) AS last_major,
    arg_max_null(code, latest_key) AS code,
    bool_or(graduated) AS graduated,
    min(previous_end) AS previous_end, max(uid) AS uid, max(college_name) AS college_name,
    max(public_private) AS public_private, max(level) AS level, max(degree_title) AS degree_title
  FROM island_spells
  GROUP BY as_of, student_id, college_code_branch, spell_no
), neighbors AS (
  SELECT *,
    lead(start_date) OVER w AS next_start,
    lead(college_code_branch) OVER w AS next_college,
    lag(college_code_branch) OVER w AS prev_college,
    CAST(date_diff('day', end_date, lead(start_date) OVER w) AS INTEGER) AS days_to_next
  FROM spells
  WINDOW w AS (PARTITION BY as_of, student_id ORDER BY start_date, end_date, college_code_branch)
), statuses AS (
  SELECT *,
    CASE WHEN graduated THEN 'Graduated'
         WHEN code = 'W' THEN 'Withdrew'
         WHEN next_college IS NOT NULL AND next_college <> college_code_branch AND days_to_next < 131 THEN 'Transferred Within 131 days'
         WHEN next_college IS NOT NULL AND next_college <> college_code_branch AND days_to_next > 131 THEN 'Transferred After 131 days'
         WHEN code = 'F' THEN 'Enrolled Full-time'
         WHEN code = 'H' THEN 'Enrolled Half-time'
         WHEN code = 'Q' THEN 'Enrolled Three Quarter-time'
         WHEN code = 'L' THEN 'Enrolled Less Than Half-time'
         WHEN code = 'A' THEN 'On Leave'
         ELSE 'Enrolled (No Detail)' END AS status
  FROM neighbors
)
SELECT as_of, uid || college_code_branch || CAST(first_island_no AS VARCHAR) AS id,
  uid AS your_unique_identifier, college_name AS college_text__c, college_code_branch, public_private,
  level AS _2_year_4_year, previous_end AS previous_end_date__c, start_date AS start_date__c,
  end_date AS end_date__c, next_start AS next_start_date__c, days_to_next AS daysgap,
  as_of AS date_last_verified__c, status AS status__c, 'National Student Clearinghouse' AS data_source__c,
  degree_title AS degree_text__c, last_major AS major_text__c,
  row_number() OVER (PARTITION BY as_of ORDER BY uid || college_code_branch || CAST(first_island_no AS VARCHAR), start_date, end_date) AS index_for_debugging
FROM statuses
