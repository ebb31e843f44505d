-- uses: charges_with_providers
SELECT transaction_key, if(has_app, 'Y', 'N') AS app_service_yn FROM charges_with_providers
