-- uses: latest_current_providers
SELECT transaction_key, transaction_type, amount, date_value AS service_date,
       encounter_id, patient_class,
       (SELECT max(mrn) FROM patients p
        WHERE p.durable_key = t.patient_durable_key AND p.is_current = 1) AS patient_mrn,
       s.name AS service_provider_name, s.provider_type AS service_provider_type,
       b.name AS billing_provider_name, b.provider_type AS billing_provider_type,
       own.name AS department_name, serving.name AS service_department_name, account_id
FROM billing_transactions t
LEFT JOIN dates ON dates.date_key = t.service_date_key
LEFT JOIN encounters e ON e.encounter_key = t.encounter_key
LEFT JOIN latest_current_providers s ON s.durable_key = t.service_provider_durable_key
LEFT JOIN latest_current_providers b ON b.durable_key = t.billing_provider_durable_key
LEFT JOIN departments own ON own.department_key = t.department_key
LEFT JOIN departments serving ON serving.department_key = t.service_department_key
LEFT JOIN accounts a ON a.account_key = t.account_key AND a.account_key > 0
