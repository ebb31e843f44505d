-- uses: keyed_report_rows
SELECT * EXCLUDE (encounter_key, is_visit) FROM keyed_report_rows
