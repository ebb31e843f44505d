-- uses: ledger_charges
WITH per_system AS (
    SELECT patient_durable_key, billing_system, sum(amount) AS net, sum(quantity)::BIGINT AS units,
           count(nullif(amount, 0)) AS priced
    FROM ledger_charges GROUP BY 1, 2
)
SELECT patient_durable_key,
       max(net) FILTER (billing_system = 'Professional') AS pb_amount,
       max(units) FILTER (billing_system = 'Professional') AS pb_quantity,
       max(priced) FILTER (billing_system = 'Professional') AS pb_count,
       max(net) FILTER (billing_system = 'Hospital') AS hb_amount,
       max(units) FILTER (billing_system = 'Hospital') AS hb_quantity,
       max(priced) FILTER (billing_system = 'Hospital') AS hb_count
FROM per_system GROUP BY 1
