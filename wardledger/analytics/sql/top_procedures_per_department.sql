-- uses: ledger_charges
SELECT service_department_key, billing_system,
       row_number() OVER (PARTITION BY service_department_key, billing_system
                          ORDER BY sum(t.amount) DESC, procedure_code)::INTEGER AS code_rank,
       procedure_code, sum(t.amount) AS amount, coalesce(sum(t.quantity), 0)::BIGINT AS quantity,
       count(DISTINCT patient_durable_key) FILTER (patient_durable_key > 0) AS patient_count
FROM ledger_charges t
WHERE billing_system IN ('Professional', 'Hospital')
  AND procedure_code IS NOT NULL AND t.amount IS NOT NULL
GROUP BY service_department_key, billing_system, procedure_code
QUALIFY code_rank <= 10
