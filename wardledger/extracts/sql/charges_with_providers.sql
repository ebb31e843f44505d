-- uses: ledger_charges, current_providers
SELECT transaction_key, s.provider AS service_provider, s.specialty AS service_provider_specialty,
       b.provider AS billing_provider, b.specialty AS billing_provider_specialty,
       1 IN (s.app_flag, b.app_flag) AS has_app
FROM ledger_charges
JOIN current_providers s ON s.durable_key = service_provider_durable_key
JOIN current_providers b ON b.durable_key = billing_provider_durable_key
