SELECT * FROM providers
-- The advanced-practice provider types.
WHERE provider_type IN ('Nurse Practitioner', 'Physician Assistant',
                        'BHS Nurse Practitioner', 'BHS Physician Assistant',
                        'Nurse Anesthetist', 'Certified Nurse Midwife')
