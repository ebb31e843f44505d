-- uses: report_rows
SELECT ['department', 'location', NULL, 'total'][grouping(location, department) + 1] AS grain,
       location, department,
       coalesce(sum(r.appointment_count), 0)::BIGINT AS appointment_count,
       coalesce(sum(r.encounter_count), 0)::BIGINT AS encounter_count,
       coalesce(sum(r.closeable_encounters), 0)::BIGINT AS closeable_encounters,
       coalesce(sum(r.open_encounters), 0)::BIGINT AS open_encounters,
       count(*) FILTER (record_type = 'Appointments' AND charge_category = '0 - Neither HB nor PB')
           AS uncharged_encounters,
       count(DISTINCT patient_mrn) AS patient_count,
       coalesce(sum(r.pb_amount), 0) AS pb_amount, coalesce(sum(r.hb_amount), 0) AS hb_amount,
       coalesce(sum(r.total_amount), 0) AS total_amount,
       sum(r.open_encounters) / nullif(sum(r.closeable_encounters), 0) AS open_rate
FROM report_rows r
GROUP BY ROLLUP (location, department) HAVING count(*) > 0
