SELECT durable_key AS patient_durable_key, mrn AS patient_mrn FROM patients WHERE is_current = 1
