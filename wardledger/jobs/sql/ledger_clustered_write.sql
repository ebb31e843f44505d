SELECT date_trunc('month', date_value)::DATE AS service_month, count(*) AS ledger_rows,
       count(DISTINCT transaction_key) AS transaction_count, sum(amount) AS amount,
       min(encounter_key) AS lowest_encounter_key, max(encounter_key) AS highest_encounter_key
FROM billing_transactions LEFT JOIN dates ON date_key = service_date_key
GROUP BY 1
