-- uses: closeable_visits
SELECT visit_key, encounter_id, provider_durable_key, department_key, visit_date,
       (DATE '2019-03-31' - visit_date)::INTEGER AS days_open,
       row_number() OVER (PARTITION BY provider_durable_key
                          ORDER BY visit_date NULLS LAST, visit_key) AS queue_position
FROM closeable_visits WHERE closed = 0
