-- uses: charge_detail
SELECT grouped_by, key, sum(amount) AS amount
FROM charge_detail UNPIVOT INCLUDE NULLS (key FOR grouped_by IN
    (service_date_key, service_department_key, billing_provider_durable_key))
GROUP BY 1, 2
