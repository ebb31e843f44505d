-- uses: ledger_charges
SELECT patient_durable_key, account_key, sum(amount) AS account_amount
FROM ledger_charges GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY patient_durable_key
                           ORDER BY account_amount DESC NULLS LAST, account_key NULLS LAST) = 1
