-- uses: distinct_charges
SELECT transaction_key, encounter_key, amount,
       count(*) OVER encounter AS encounter_charges, sum(amount) OVER encounter AS encounter_amount,
       amount::DOUBLE / nullif(encounter_amount, 0) AS amount_share,
       rank() OVER (encounter ORDER BY amount DESC) AS amount_rank
FROM distinct_charges WHERE encounter_key > 0 AND amount IS NOT NULL
WINDOW encounter AS (PARTITION BY encounter_key)
