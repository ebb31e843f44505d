SELECT visit_key, encounter_key,
       v.patient_durable_key IS NOT DISTINCT FROM e.patient_durable_key AS same_patient,
       v.provider_durable_key IS NOT DISTINCT FROM e.provider_durable_key AS same_provider,
       v.date_key IS NOT DISTINCT FROM e.date_key AS same_day
FROM visits v JOIN encounters e USING (encounter_key)
