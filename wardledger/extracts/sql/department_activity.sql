SELECT 'Encounters' AS record_type, department_key, encounter_type,
       sum(row_count)::BIGINT AS encounter_count
FROM encounters GROUP BY ALL
UNION ALL BY NAME
SELECT 'Ledger' AS record_type, department_key, transaction_type, sum(amount) AS amount
FROM billing_transactions GROUP BY ALL
