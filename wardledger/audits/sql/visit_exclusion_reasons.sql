-- uses: report_scope, current_providers, service_departments, appointment_statuses
-- uses: current_patients
SELECT DISTINCT visit_key, encounter_key,
       CASE WHEN first_key IS NULL THEN 'outside_window'
            WHEN row_count IS DISTINCT FROM 1 THEN 'not_counted'
            WHEN (visit_type IN ('FINANCIAL NAVIGATOR', 'FINANCIAL NAVIGATOR TRANSFER'))
                 IS NOT FALSE THEN 'visit_type'
            WHEN (encounter_type IN ('Erroneous Encounter', 'Erroneous Telephone Encounter'))
                 IS NOT FALSE THEN 'encounter_type'
            WHEN (encounter_key IN (SELECT encounter_key FROM encounters))
                 IS NOT TRUE THEN 'encounter'
            WHEN (provider_durable_key IN (SELECT durable_key FROM current_providers))
                 IS NOT TRUE THEN 'provider'
            WHEN (department_key IN (SELECT department_key FROM service_departments))
                 IS NOT TRUE THEN 'department'
            WHEN (profile_key IN (SELECT profile_key FROM appointment_statuses))
                 IS NOT TRUE THEN 'status'
            WHEN (patient_durable_key IN (SELECT patient_durable_key FROM current_patients))
                 IS NOT TRUE THEN 'patient'
            ELSE 'reported' END AS outcome
FROM visits LEFT JOIN report_scope ON date_key BETWEEN first_key AND last_key
