-- uses: ledger_charges, report_scope, area_departments, closure_counters, non_visit_encounters
-- uses: shown_charges, booked_contacts, unbooked_contacts
WITH shown AS (
    SELECT DISTINCT service_date_key, patient_durable_key, service_provider_durable_key,
           billing_provider_durable_key, encounter_key, service_department_key, true AS is_shown
    FROM shown_charges
    WHERE encounter_key IN (SELECT encounter_key FROM booked_contacts
                            UNION SELECT encounter_key FROM unbooked_contacts)
)
SELECT CASE WHEN (encounter_key > 0 AND encounter_key IN (SELECT encounter_key FROM encounters))
                 IS NOT TRUE THEN 'no_encounter'
            WHEN (department_key IN (SELECT department_key FROM area_departments))
                 IS NOT TRUE THEN 'other_area'
            WHEN (encounter_key IN (SELECT encounter_key FROM closure_counters
                                    UNION SELECT encounter_key FROM non_visit_encounters))
                 IS NOT TRUE THEN 'encounter_excluded'
            WHEN is_shown IS NULL THEN 'lookup_failed'
            WHEN billing_system IN ('Professional', 'Hospital') THEN 'reported'
            ELSE 'other_system' END AS outcome,
       department_key, count(*) AS ledger_rows, coalesce(sum(amount), 0) AS amount
FROM ledger_charges
SEMI JOIN report_scope ON service_date_key BETWEEN first_key AND last_key
NATURAL LEFT JOIN shown
GROUP BY 1, 2
