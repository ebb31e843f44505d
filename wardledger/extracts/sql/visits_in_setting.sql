SELECT visits.* FROM visits JOIN encounters USING (encounter_key) WHERE patient_class = 'Outpatient'
