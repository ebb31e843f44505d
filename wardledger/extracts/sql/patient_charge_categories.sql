-- uses: patient_system_totals, category_names
SELECT patient_durable_key, charge_category
FROM patient_system_totals
JOIN category_names ON has_pb = (coalesce(pb_count, 0) > 0) AND has_hb = (coalesce(hb_count, 0) > 0)
