-- uses: current_patients
SELECT patient_durable_key, encounter_key, patient_mrn AS mrn
FROM encounters JOIN current_patients USING (patient_durable_key)
