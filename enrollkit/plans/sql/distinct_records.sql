-- Distinct records with first and last report dates.
SELECT your_unique_identifier, first_name, middle_name, last_name, name_suffix, requester_return_field, record_found_y_n, high_school_code, high_school_grad_date, college_code_branch, college_name, college_state, _2_year_4_year, public_private, enrollment_begin, enrollment_end, enrollment_status, graduated, graduation_date, degree_title, major, college_sequence, program_code, min(as_of) AS first_as_of, max(as_of) AS last_as_of,
  count(DISTINCT extract_file) AS files, count(*) AS lines
FROM enrollment_detail GROUP BY your_unique_identifier, first_name, middle_name, last_name, name_suffix, requester_return_field, record_found_y_n, high_school_code, high_school_grad_date, college_code_branch, college_name, college_state, _2_year_4_year, public_private, enrollment_begin, enrollment_end, enrollment_status, graduated, graduation_date, degree_title, major, college_sequence, program_code
