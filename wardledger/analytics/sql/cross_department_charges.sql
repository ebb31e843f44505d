-- uses: ledger_charges
SELECT *,
       total_amount::DOUBLE
           / nullif(sum(total_amount) OVER (PARTITION BY encounter_department_key), 0)
           AS amount_share
FROM (SELECT e.department_key AS encounter_department_key, service_department_key,
             count(DISTINCT encounter_key) AS encounter_count,
             sum(amount) FILTER (billing_system = 'Professional') AS pb_amount,
             sum(amount) FILTER (billing_system = 'Hospital') AS hb_amount,
             coalesce(pb_amount + hb_amount, pb_amount, hb_amount, 0) AS total_amount
      FROM ledger_charges JOIN encounters e USING (encounter_key)
      WHERE encounter_key > 0 GROUP BY 1, 2)
