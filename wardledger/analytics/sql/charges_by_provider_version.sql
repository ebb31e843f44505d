-- uses: ledger_charges, latest_current_providers
SELECT (SELECT specialty FROM providers v
        WHERE v.durable_key = service_provider_durable_key AND v.valid_from <= date_value
        ORDER BY v.valid_from DESC, v.provider_key DESC LIMIT 1) AS specialty_then,
       today.specialty AS specialty_now,
       count(*) AS charge_rows, coalesce(sum(amount), 0) AS amount
FROM ledger_charges
LEFT JOIN dates ON date_key = service_date_key
LEFT JOIN latest_current_providers today ON today.durable_key = service_provider_durable_key
GROUP BY 1, 2
