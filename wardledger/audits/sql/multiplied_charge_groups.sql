-- uses: shown_charges, booked_contacts, unbooked_contacts
SELECT service_date_key, patient_durable_key, service_provider_durable_key,
       billing_provider_durable_key, encounter_key, service_department_key,
       count(*) AS report_rows, total_amount, total_amount * (count(*) - 1) AS overstated_amount
FROM shown_charges
JOIN (SELECT encounter_key FROM booked_contacts
      UNION ALL SELECT encounter_key FROM unbooked_contacts) USING (encounter_key)
GROUP BY 1, 2, 3, 4, 5, 6, total_amount HAVING count(*) > 1
