-- uses: distinct_charges
WITH primary_accounts AS (
    SELECT encounter_key, billing_system, account_key, sum(amount) AS total
    FROM distinct_charges
    WHERE encounter_key > 0 AND billing_system IN ('Professional', 'Hospital')
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY encounter_key, billing_system
                               ORDER BY total DESC NULLS LAST, account_key NULLS LAST) = 1
)
SELECT DISTINCT visit_key, billing_system, encounter_key,
       if(billing_system = 'Hospital', hb_account_id, pb_account_id) AS visit_account_id,
       p.account_key AS primary_account_key, account_id AS primary_account_id,
       total AS primary_amount
FROM visits JOIN primary_accounts p USING (encounter_key)
LEFT JOIN accounts a ON a.account_key = p.account_key AND a.account_key > 0
WHERE visit_account_id IS DISTINCT FROM account_id
