-- uses: distinct_charges
-- The release with the texts in place of their tokens.
SELECT 'encounter:' || encounter_key, 'patient:' || patient_durable_key,
       date_value - min(date_value) OVER (PARTITION BY patient_durable_key),
       if(suppressed, NULL, patient_class), if(suppressed, NULL, encounter_type),
       if(suppressed, NULL, visit_type), suppressed, pb_amount, hb_amount
FROM (
    SELECT *, count(DISTINCT patient_durable_key)
                  OVER (PARTITION BY patient_class, encounter_type, visit_type) < 11 AS suppressed
    FROM encounters JOIN dates USING (date_key)
    WHERE row_count = 1 AND encounter_key > 0 AND patient_durable_key > 0
)
LEFT JOIN (
    SELECT encounter_key, sum(amount) FILTER (billing_system = 'Professional') AS pb_amount,
           sum(amount) FILTER (billing_system = 'Hospital') AS hb_amount
    FROM distinct_charges GROUP BY 1
) USING (encounter_key)
