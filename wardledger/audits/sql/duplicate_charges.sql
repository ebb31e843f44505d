-- uses: distinct_charges
SELECT transaction_key, min(transaction_key) OVER twins AS original_key,
       encounter_key, procedure_code, amount, count(*) OVER twins AS twin_count
FROM distinct_charges t
ANTI JOIN billing_transactions later ON later.corrects_key = t.transaction_key
WHERE amount > 0 AND encounter_key > 0
  AND COLUMNS(['service_date_key', 'patient_durable_key', 'service_provider_durable_key',
               'billing_system', 'procedure_code', 'quantity']) IS NOT NULL
WINDOW twins AS (PARTITION BY encounter_key, service_date_key, patient_durable_key,
                 service_provider_durable_key, billing_system, procedure_code, quantity, amount)
QUALIFY transaction_key <> original_key
