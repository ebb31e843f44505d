-- uses: labelled_providers
SELECT provider_key, durable_key, valid_from, provider FROM labelled_providers
