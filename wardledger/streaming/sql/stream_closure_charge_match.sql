-- uses: distinct_charges
WITH closures AS (
    SELECT DISTINCT update_key, encounter_key, changed_at
    FROM visit_updates JOIN dates ON dates.date_key = closed_date_key
    WHERE operation <> 'delete' AND closed = 1 AND encounter_key > 0
      AND changed_at::DATE = date_value
)
SELECT update_key, transaction_key, c.encounter_key, changed_at, posted_at, amount
FROM closures c
LEFT JOIN (FROM distinct_charges WHERE billing_system = 'Professional') t
  ON t.encounter_key = c.encounter_key
 AND posted_at BETWEEN changed_at AND changed_at + INTERVAL 72 HOUR
