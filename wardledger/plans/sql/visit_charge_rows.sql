-- uses: keyed_charge_rows
SELECT * EXCLUDE (encounter_key, is_visit) FROM keyed_charge_rows WHERE is_visit
