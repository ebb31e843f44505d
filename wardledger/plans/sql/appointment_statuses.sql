-- uses: status_meanings
SELECT profile_key, status, attended,
       coalesce(known_group, 5) AS status_group,
       coalesce(known_label, status) AS status_sort_label
FROM appointment_profiles LEFT JOIN status_meanings ON status = known_status
WHERE status NOT IN ('Canceled', 'HH Incomplete')
