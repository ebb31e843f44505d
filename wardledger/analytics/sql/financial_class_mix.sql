WITH payers AS (
    SELECT encounter_key, last(financial_class ORDER BY visit_key) AS financial_class
    FROM visits WHERE encounter_key > 0 GROUP BY 1
)
SELECT financial_class, billing_system, count(*) AS ledger_rows,
       coalesce(sum(amount) FILTER (transaction_type = 'Charge'), 0) AS charged,
       coalesce(-sum(amount) FILTER (transaction_type IN ('Payment', 'Refund')), 0) AS collected,
       coalesce(-sum(amount) FILTER (transaction_type = 'Adjustment'), 0) AS written_off,
       collected::DOUBLE / nullif(charged, 0) AS collection_rate
FROM billing_transactions LEFT JOIN payers USING (encounter_key)
GROUP BY 1, 2
