SELECT encounter_id AS encounter, encounter_type AS kind, patient_class AS setting,
       (row_count = 1) IS TRUE AS is_counted, encounter_key <= 0 AS is_placeholder
FROM encounters
