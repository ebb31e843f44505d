-- uses: appointment_providers, department_labels, appointment_statuses
SELECT visit_key, date_key, appt_provider, department, location, status
FROM visits
JOIN appointment_providers USING (provider_durable_key)
JOIN department_labels USING (department_key)
JOIN appointment_statuses USING (profile_key)
