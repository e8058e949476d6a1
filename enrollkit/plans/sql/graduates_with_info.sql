-- Graduates with their student record on the graduation date.
SELECT g.student_id, g.graduation_date, g.graduation_year, g.site_id, g.site_short_name, h.first_name, h.last_name,
  h.birth_date, h.gender, h.federal_race, h.is_sed, h.is_ell, h.has_iep
FROM (SELECT DISTINCT * FROM hs_graduates) g JOIN student_history h ON h.student_id = g.student_id AND h.school_date = g.graduation_date
