-- uses: keyed_non_visit_appointments
SELECT * EXCLUDE (encounter_key) FROM keyed_non_visit_appointments
