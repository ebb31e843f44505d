SELECT encounter_key, replace(id_type, 'encounter:', '') AS appointment_type FROM encounters
