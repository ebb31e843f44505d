-- uses: report_scope
SELECT * FROM encounters
SEMI JOIN report_scope ON date_key BETWEEN first_key AND last_key
ANTI JOIN visits USING (encounter_key)
WHERE encounter_key > 0 AND row_count = 1
  AND visit_type NOT IN ('FINANCIAL NAVIGATOR', 'FINANCIAL NAVIGATOR TRANSFER', '*Unspecified')
  AND encounter_type NOT IN ('Erroneous Encounter', 'Erroneous Telephone Encounter')
