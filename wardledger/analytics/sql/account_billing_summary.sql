-- uses: distinct_transactions, distinct_charges
WITH sums AS (
    SELECT account_key,
           sum(amount) FILTER (transaction_type = 'Charge') AS charged,
           sum(amount) FILTER (transaction_type = 'Payment') AS paid,
           sum(amount) FILTER (transaction_type = 'Adjustment') AS adjusted,
           sum(amount) FILTER (transaction_type = 'Refund') AS refunded,
           coalesce(sum(amount), 0) AS balance,
           count(DISTINCT encounter_key) FILTER (encounter_key > 0) AS encounter_count
    FROM distinct_transactions WHERE account_key > 0 GROUP BY 1
), lists AS (
    SELECT account_key,
           string_agg(procedure_code, ', ' ORDER BY net DESC NULLS LAST, procedure_code) AS codes
    FROM (SELECT account_key, procedure_code, sum(amount) AS net
          FROM distinct_charges GROUP BY 1, 2 HAVING sum(quantity) <> 0)
    GROUP BY 1
)
SELECT account_key, account_id, charged, paid, adjusted, refunded, balance, encounter_count, codes
FROM sums LEFT JOIN lists USING (account_key) LEFT JOIN accounts USING (account_key)
