WITH records (record_type, record_key, patient_durable_key, date_key, detail, amount) AS (
    SELECT 'Encounter', encounter_key, patient_durable_key, date_key, encounter_type, NULL
    FROM encounters
    UNION SELECT 'Visit', visit_key, patient_durable_key, date_key, visit_type, NULL FROM visits
    UNION SELECT 'Transaction', transaction_key, patient_durable_key, service_date_key,
                 transaction_type, amount
          FROM billing_transactions
)
SELECT record_type, record_key, patient_durable_key, date_value AS activity_date, detail, amount,
       row_number() OVER history AS sequence_number,
       (date_value - lag(date_value) OVER history)::INTEGER AS days_since_previous
FROM records JOIN dates USING (date_key)
WHERE patient_durable_key > 0
WINDOW history AS (PARTITION BY patient_durable_key
                   ORDER BY date_value, record_type = 'Transaction', record_type, record_key)
