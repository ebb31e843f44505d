-- uses: ledger_charges, category_names
WITH counts AS (
    SELECT encounter_key,
           count(*) FILTER (billing_system = 'Professional' AND amount <> 0) AS pb_count,
           count(*) FILTER (billing_system = 'Hospital' AND amount <> 0) AS hb_count,
           min(posted_at) FILTER (billing_system = 'Professional' AND amount <> 0) AS first_pb_at,
           min(posted_at) FILTER (billing_system = 'Hospital' AND amount <> 0) AS first_hb_at
    FROM ledger_charges WHERE encounter_key > 0 GROUP BY 1
)
SELECT counts.*, charge_category
FROM counts JOIN category_names ON has_pb = (pb_count > 0) AND has_hb = (hb_count > 0)
