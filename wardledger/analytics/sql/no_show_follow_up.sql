WITH booked AS (
    SELECT DISTINCT *
    FROM visits JOIN dates USING (date_key) JOIN appointment_profiles USING (profile_key)
    WHERE row_count = 1 AND patient_durable_key > 0
)
SELECT m.visit_key, m.patient_durable_key, m.date_value AS missed_date,
       n.visit_key AS next_visit_key, (n.date_value - m.date_value)::INTEGER AS days_until_seen,
       if(n.visit_key IS NULL, NULL,
          (m.provider_durable_key > 0 AND m.provider_durable_key = n.provider_durable_key) IS TRUE
         ) AS same_provider
FROM booked m
LEFT JOIN (FROM booked WHERE status IN ('Completed', 'Arrived')) n
  ON n.patient_durable_key = m.patient_durable_key AND n.date_value > m.date_value
WHERE m.status IN ('No Show', 'Left without seen')
QUALIFY row_number() OVER (PARTITION BY m.visit_key
                           ORDER BY n.date_value, n.time_key NULLS LAST, n.visit_key) = 1
