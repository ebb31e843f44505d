-- uses: labelled_providers
SELECT provider_key, durable_key, provider, provider_type, provider_id, npi, specialty,
       -- The advanced-practice provider types.
       if(provider_type IN ('Nurse Practitioner', 'Physician Assistant',
                            'BHS Nurse Practitioner', 'BHS Physician Assistant',
                            'Nurse Anesthetist', 'Certified Nurse Midwife'), 1, 0) AS app_flag
FROM labelled_providers
WHERE is_current = 1 AND (provider_key < 0 OR id_type = 'provider')
