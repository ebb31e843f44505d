-- uses: ledger_charges
SELECT posted_at::DATE AS posting_date, service_area_id, location_id,
       sum(amount) FILTER (billing_system = 'Professional') AS pb_amount,
       sum(amount) FILTER (billing_system = 'Hospital') AS hb_amount,
       coalesce(pb_amount + hb_amount, pb_amount, hb_amount, 0) AS total_amount,
       count(nullif(amount, 0)) AS charge_count
FROM ledger_charges LEFT JOIN departments USING (department_key)
WHERE posted_at IS NOT NULL
GROUP BY 1, 2, 3
