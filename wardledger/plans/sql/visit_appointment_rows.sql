-- uses: keyed_visit_appointments
SELECT * EXCLUDE (encounter_key) FROM keyed_visit_appointments
