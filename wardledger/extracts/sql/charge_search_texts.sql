-- uses: charges_with_providers
SELECT transaction_key, service_provider || '; ' || billing_provider AS provider_search
FROM charges_with_providers
