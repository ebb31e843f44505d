-- uses: covered_charges
SELECT billing_system, account_key, sum(amount) AS amount, count(nullif(amount, 0)) AS charge_count
FROM covered_charges GROUP BY 1, 2
