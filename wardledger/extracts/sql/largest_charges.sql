-- uses: distinct_charges
SELECT transaction_key, encounter_key, procedure_code, amount
FROM distinct_charges WHERE amount IS NOT NULL
ORDER BY amount DESC, transaction_key LIMIT 100
