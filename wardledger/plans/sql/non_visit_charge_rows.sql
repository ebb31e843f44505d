-- uses: keyed_charge_rows
SELECT * EXCLUDE (encounter_key, is_visit, appointment_status, financial_class, complete_flag,
                  closed_yn, closed_date_key, status_sort_label, status_group)
FROM keyed_charge_rows WHERE NOT is_visit
