-- uses: ledger_charges, report_scope, area_departments
SELECT ledger_charges.*
FROM ledger_charges
SEMI JOIN report_scope ON service_date_key BETWEEN first_key AND last_key
SEMI JOIN area_departments USING (department_key)
SEMI JOIN encounters USING (encounter_key)
WHERE encounter_key > 0
