-- uses: unbooked_contacts, current_patients, encounter_charge_category
SELECT 'Appointments' AS record_type, appointment_type, encounter_id, patient_class,
       COLUMNS('^appt_provider'), appt_provider AS provider_search,
       if(app_flag = 1, 'Y', 'N') AS app_service_yn,
       department, department_id, location, location_id, encounter_type, visit_type,
       date_key AS activity_date_key, patient_mrn, 1 AS appointment_count,
       coalesce(e.charge_category, '0 - Neither HB nor PB') AS charge_category,
       1 AS encounter_count, 0 AS closeable_encounters, 0 AS open_encounters,
       encounter_key
FROM unbooked_contacts
JOIN current_patients USING (patient_durable_key)
LEFT JOIN encounter_charge_category e USING (encounter_key)
