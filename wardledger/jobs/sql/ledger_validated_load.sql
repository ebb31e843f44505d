SELECT transaction_key, count(*) AS copies,
       CASE WHEN dates.date_key IS NULL THEN 'unknown_date'
            WHEN e.encounter_key IS NULL THEN 'unknown_encounter'
            WHEN own.department_key IS NULL OR serving.department_key IS NULL
                THEN 'unknown_department'
            WHEN t.patient_durable_key IS NULL OR service_provider_durable_key IS NULL
                OR billing_provider_durable_key IS NULL THEN 'missing_key'
            WHEN transaction_type IS NULL OR billing_system IS NULL OR amount IS NULL
                THEN 'missing_value'
            ELSE 'loaded' END AS outcome
FROM billing_transactions t
LEFT JOIN dates ON dates.date_key = t.service_date_key
LEFT JOIN encounters e ON e.encounter_key = t.encounter_key
LEFT JOIN departments own ON own.department_key = t.department_key
LEFT JOIN departments serving ON serving.department_key = t.service_department_key
GROUP BY ALL
