-- uses: booked_contacts, current_patients, encounter_charge_category
SELECT 'Appointments' AS record_type, appointment_type, encounter_id, patient_class,
       COLUMNS('^appt_provider'), appt_provider AS provider_search,
       if(app_flag = 1, 'Y', 'N') AS app_service_yn,
       department, department_id, location, location_id,
       appointment_status, encounter_type, visit_type, financial_class,
       date_key AS activity_date_key, appointment_time_key, patient_mrn,
       hb_account_id, pb_account_id, complete_flag, closed_yn, closed_date_key,
       row_count AS appointment_count,
       if(attended = 1, coalesce(e.charge_category, '0 - Neither HB nor PB'), NULL)
           AS charge_category,
       status_sort_label, status_group, encounter_count, closeable_encounters, open_encounters,
       encounter_key
FROM booked_contacts
JOIN current_patients USING (patient_durable_key)
LEFT JOIN encounter_charge_category e USING (encounter_key)
