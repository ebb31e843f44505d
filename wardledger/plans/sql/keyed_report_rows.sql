-- uses: keyed_charge_rows, keyed_visit_appointments, keyed_non_visit_appointments
FROM keyed_charge_rows
UNION ALL BY NAME SELECT *, true AS is_visit FROM keyed_visit_appointments
UNION ALL BY NAME SELECT *, false AS is_visit FROM keyed_non_visit_appointments
