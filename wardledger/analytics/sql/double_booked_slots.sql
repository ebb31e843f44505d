-- uses: contact_visits, appointment_statuses
SELECT provider_durable_key, date_key, time_key,
       count(DISTINCT patient_durable_key) AS booked_patients,
       count(DISTINCT patient_durable_key) FILTER (attended = 1) AS attended_patients
FROM contact_visits JOIN appointment_statuses USING (profile_key)
WHERE provider_durable_key > 0 AND date_key > 0 AND time_key > 0 AND patient_durable_key > 0
GROUP BY 1, 2, 3 HAVING booked_patients > 1
