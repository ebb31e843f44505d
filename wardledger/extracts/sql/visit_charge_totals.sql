-- uses: ledger_charges
SELECT encounter_key, visit_key, charge_count, amount
FROM visits
LEFT JOIN (SELECT encounter_key, count(nullif(amount, 0)) AS charge_count, sum(amount) AS amount
           FROM ledger_charges WHERE encounter_key > 0 GROUP BY 1) USING (encounter_key)
