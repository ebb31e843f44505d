-- uses: ledger_charges
SELECT service_provider_durable_key, count(*) AS charge_rows,
       count(nullif(amount, 0)) AS priced_rows
FROM ledger_charges GROUP BY 1
