-- uses: non_visit_encounters, appointment_providers, department_labels
SELECT *, replace(id_type, 'encounter:', '') AS appointment_type
FROM non_visit_encounters
JOIN appointment_providers USING (provider_durable_key)
JOIN department_labels USING (department_key)
