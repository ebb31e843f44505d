-- uses: non_visit_encounters
SELECT * FROM visits WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (patient_class), 0 AS time_key FROM non_visit_encounters
