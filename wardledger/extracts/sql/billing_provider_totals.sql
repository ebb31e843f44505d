-- uses: ledger_charges
SELECT billing_provider_durable_key,
       sum(amount) FILTER (billing_system = 'Professional') AS pb_amount,
       sum(amount) FILTER (billing_system = 'Hospital') AS hb_amount,
       coalesce(pb_amount + hb_amount, pb_amount, hb_amount, 0) AS total_amount
FROM ledger_charges GROUP BY 1
