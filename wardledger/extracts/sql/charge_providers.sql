-- uses: charges_with_providers
SELECT * EXCLUDE (has_app) FROM charges_with_providers
