-- uses: booked_contacts, unbooked_contacts, shown_charges, category_names
WITH contacts AS (
    SELECT * EXCLUDE (patient_durable_key, hb_account_id, pb_account_id), true AS is_visit
    FROM booked_contacts
    UNION ALL BY NAME
    SELECT * EXCLUDE (patient_durable_key), 0 AS appointment_time_key, false AS is_visit
    FROM unbooked_contacts
), joined AS (
    SELECT *,
           bool_or(coalesce(pb_count, 0) > 0) OVER encounter AS has_pb,
           bool_or(coalesce(hb_count, 0) > 0) OVER encounter AS has_hb
    FROM contacts JOIN shown_charges USING (encounter_key)
    WINDOW encounter AS (PARTITION BY encounter_key)
)
SELECT 'Charges' AS record_type, appointment_type, encounter_id, patient_class,
       COLUMNS('^(appt|service|billing)_provider(_type|_specialty)?$'),
       appt_provider || '; ' || service_provider || '; ' || billing_provider AS provider_search,
       if(1 IN (app_flag, charge_app_flag), 'Y', 'N') AS app_service_yn,
       department, department_id, location, location_id,
       COLUMNS('^charge_(department|location)'),
       appointment_status, encounter_type, visit_type, financial_class,
       service_date_key AS activity_date_key, appointment_time_key, patient_mrn,
       hb_account_id, pb_account_id, complete_flag, closed_yn, closed_date_key,
       0 AS appointment_count,
       pb_amount, pb_count, pb_quantity, pb_codes, hb_amount, hb_count, hb_quantity, hb_codes,
       total_amount, charge_category, status_sort_label, status_group,
       0 AS encounter_count, 0 AS closeable_encounters, 0 AS open_encounters,
       encounter_key, is_visit
FROM joined JOIN category_names USING (has_pb, has_hb)
