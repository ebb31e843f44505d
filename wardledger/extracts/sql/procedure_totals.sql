-- uses: ledger_charges
SELECT billing_system, procedure_code, sum(amount) AS amount, sum(quantity)::BIGINT AS quantity
FROM ledger_charges GROUP BY 1, 2
