-- uses: visits_with_counters, appointment_providers, department_labels
SELECT * RENAME (status AS appointment_status, time_key AS appointment_time_key,
                 complete AS complete_flag),
       replace(id_type, 'encounter:', '') AS appointment_type
FROM visits_with_counters
JOIN (SELECT encounter_key, patient_class FROM encounters) USING (encounter_key)
JOIN appointment_providers USING (provider_durable_key)
JOIN department_labels USING (department_key)
