-- uses: charge_summary, current_providers, department_labels, current_patients
-- The charge groups that pass their own lookups.
SELECT g.*, patient_mrn,
       s.provider AS service_provider, s.provider_type AS service_provider_type,
       s.specialty AS service_provider_specialty,
       b.provider AS billing_provider, b.provider_type AS billing_provider_type,
       b.specialty AS billing_provider_specialty,
       greatest(s.app_flag, b.app_flag) AS charge_app_flag,
       d.department AS charge_department, d.department_id AS charge_department_id,
       d.location AS charge_location, d.location_id AS charge_location_id,
       (SELECT account_id FROM accounts WHERE account_key = hb_account_key AND account_key > 0)
           AS hb_account_id,
       (SELECT account_id FROM accounts WHERE account_key = pb_account_key AND account_key > 0)
           AS pb_account_id,
       coalesce(pb_amount + hb_amount, pb_amount, hb_amount, 0) AS total_amount
FROM charge_summary g
JOIN current_patients USING (patient_durable_key)
JOIN current_providers s ON s.durable_key = service_provider_durable_key
JOIN current_providers b ON b.durable_key = billing_provider_durable_key
JOIN department_labels d ON d.department_key = service_department_key
