-- uses: keyed_report_rows
WITH sides AS (
    SELECT encounter_key,
           any_value(charge_category) FILTER (record_type = 'Appointments') AS appointment_category,
           any_value(charge_category) FILTER (record_type = 'Charges') AS charge_row_category,
           count(*) FILTER (record_type = 'Appointments') AS appointment_rows,
           count(*) FILTER (record_type = 'Charges') AS charge_rows
    FROM keyed_report_rows GROUP BY 1
)
SELECT encounter_key,
       CASE WHEN appointment_rows = 0 THEN 'no_appointment_row'
            WHEN charge_rows = 0 AND appointment_category <> '0 - Neither HB nor PB'
                THEN 'no_charge_rows'
            WHEN appointment_category <> charge_row_category THEN 'different_category'
       END AS conflict,
       * EXCLUDE (encounter_key)
FROM sides WHERE conflict IS NOT NULL
