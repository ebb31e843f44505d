SELECT * FROM encounters
WHERE row_count = 1
  AND visit_type NOT IN ('FINANCIAL NAVIGATOR', 'FINANCIAL NAVIGATOR TRANSFER')
  AND encounter_type NOT IN ('Erroneous Encounter', 'Erroneous Telephone Encounter')
