-- Title case of every distinct name: a capital after every non-letter.
SELECT name, CASE WHEN name = '' THEN '' ELSE array_to_string(list_transform(range(1, length(name) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(name, i - 1, 1), '\p{L}') THEN upper(substr(name, i, 1)) ELSE lower(substr(name, i, 1)) END), '') END AS title
FROM (SELECT first_name AS name FROM enrollment_detail UNION SELECT middle_name FROM enrollment_detail
      UNION SELECT last_name FROM enrollment_detail UNION SELECT name_suffix FROM enrollment_detail)
WHERE name IS NOT NULL
