-- Typed raw lines of every extract.
SELECT as_of, extract_file AS src_file, line_no AS src_row, CASE WHEN c_uid LIKE '%\_' ESCAPE '\' THEN substr(c_uid, 1, length(c_uid) - 1) ELSE c_uid END AS student_id, c_uid AS your_unique_identifier, c_1 AS first_name, c_2 AS middle_name, c_3 AS last_name, c_4 AS name_suffix, c_5 AS requester_return_field, c_6 AS record_found_y_n, c_7 AS high_school_code, c_8 AS high_school_grad_date, c_9 AS college_code_branch, c_10 AS college_name, c_11 AS college_state, c_12 AS _2_year_4_year, c_13 AS public_private, c_14 AS enrollment_begin, c_15 AS enrollment_end, c_16 AS enrollment_status, c_17 AS graduated, c_18 AS graduation_date, c_19 AS degree_title, c_20 AS major, c_21 AS college_sequence, c_22 AS program_code, CASE WHEN regexp_full_match(trim(c_14), '[0-9]{8}') THEN try_strptime(trim(c_14), '%Y%m%d')::DATE END AS begin_date, CASE WHEN regexp_full_match(trim(c_15), '[0-9]{8}') THEN try_strptime(trim(c_15), '%Y%m%d')::DATE END AS end_date, CASE WHEN regexp_full_match(trim(c_18), '[0-9]{8}') THEN try_strptime(trim(c_18), '%Y%m%d')::DATE END AS award_date
FROM (SELECT *, nullif(regexp_replace(your_unique_identifier, '^\s+|\s+$', '', 'g'), '') AS c_uid, nullif(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '') AS c_1, nullif(regexp_replace(middle_name, '^\s+|\s+$', '', 'g'), '') AS c_2, nullif(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '') AS c_3, nullif(regexp_replace(name_suffix, '^\s+|\s+$', '', 'g'), '') AS c_4, nullif(regexp_replace(requester_return_field, '^\s+|\s+$', '', 'g'), '') AS c_5, nullif(regexp_replace(record_found_y_n, '^\s+|\s+$', '', 'g'), '') AS c_6, nullif(regexp_replace(high_school_code, '^\s+|\s+$', '', 'g'), '') AS c_7, nullif(regexp_replace(high_school_grad_date, '^\s+|\s+$', '', 'g'), '') AS c_8, nullif(regexp_replace(college_code_branch, '^\s+|\s+$', '', 'g'), '') AS c_9, nullif(regexp_replace(college_name, '^\s+|\s+$', '', 'g'), '') AS c_10, nullif(regexp_replace(college_state, '^\s+|\s+$', '', 'g'), '') AS c_11, nullif(regexp_replace(_2_year_4_year, '^\s+|\s+$', '', 'g'), '') AS c_12, nullif(regexp_replace(public_private, '^\s+|\s+$', '', 'g'), '') AS c_13, nullif(regexp_replace(enrollment_begin, '^\s+|\s+$', '', 'g'), '') AS c_14, nullif(regexp_replace(enrollment_end, '^\s+|\s+$', '', 'g'), '') AS c_15, nullif(regexp_replace(enrollment_status, '^\s+|\s+$', '', 'g'), '') AS c_16, nullif(regexp_replace(graduated, '^\s+|\s+$', '', 'g'), '') AS c_17, nullif(regexp_replace(graduation_date, '^\s+|\s+$', '', 'g'), '') AS c_18, nullif(regexp_replace(degree_title, '^\s+|\s+$', '', 'g'), '') AS c_19, nullif(regexp_replace(major, '^\s+|\s+$', '', 'g'), '') AS c_20, nullif(regexp_replace(college_sequence, '^\s+|\s+$', '', 'g'), '') AS c_21, nullif(regexp_replace(program_code, '^\s+|\s+$', '', 'g'), '') AS c_22 FROM enrollment_detail)
