-- uses: ledger_charges
SELECT encounter_key, transaction_key, amount, service_date_key, date_key AS encounter_date_key
FROM ledger_charges JOIN encounters USING (encounter_key)
WHERE encounter_key > 0 AND service_date_key > date_key
