SELECT durable_key, lpad(right(mrn, 4), length(mrn)::INTEGER, '#') AS masked_mrn
FROM patients WHERE is_current = 1
