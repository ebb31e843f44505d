-- uses: charge_detail
-- The charge detail with the six keys of its charge group packed into one value.
SELECT struct_pack(service_date_key, patient_durable_key, service_provider_durable_key,
                   billing_provider_durable_key, encounter_key, service_department_key) AS grp,
       billing_system, account_key, procedure_code, amount, quantity, charge_count
FROM charge_detail
