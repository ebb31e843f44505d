-- uses: covered_charges
SELECT service_date_key, patient_durable_key, service_provider_durable_key,
       billing_provider_durable_key, encounter_key, service_department_key,
       billing_system, account_key, procedure_code,
       sum(amount) AS amount,
       sum(quantity)::BIGINT AS quantity,
       count(nullif(amount, 0)) AS charge_count
FROM covered_charges
GROUP BY ALL
