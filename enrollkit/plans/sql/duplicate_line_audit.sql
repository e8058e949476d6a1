-- Lines repeated within each extract file.
SELECT extract_file, CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_lines, CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM (SELECT extract_file, your_unique_identifier, first_name, middle_name, last_name, name_suffix, requester_return_field, record_found_y_n, high_school_code, high_school_grad_date, college_code_branch, college_name, college_state, _2_year_4_year, public_private, enrollment_begin, enrollment_end, enrollment_status, graduated, graduation_date, degree_title, major, college_sequence, program_code, count(*) AS n FROM enrollment_detail GROUP BY ALL) GROUP BY extract_file
