SELECT * FROM visits WHERE closed IS NULL OR (closed = 1 AND closed_date_key IS NULL)
