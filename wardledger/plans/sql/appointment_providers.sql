-- uses: current_providers
SELECT durable_key AS provider_durable_key, provider AS appt_provider,
       provider_type AS appt_provider_type, specialty AS appt_provider_specialty, app_flag
FROM current_providers
