SELECT * FROM patients WHERE is_current = 1
