WITH versions AS (
    SELECT 'patients' AS dimension, durable_key, is_current FROM patients
    UNION ALL SELECT 'providers', durable_key, is_current FROM providers
), faulty AS (
    SELECT dimension, durable_key, count(*) AS version_rows,
           count(*) FILTER (is_current = 1) AS current_rows
    FROM versions GROUP BY 1, 2 HAVING current_rows <> 1
)
SELECT *, if(dimension = 'patients',
             (SELECT count(*) FROM encounters WHERE patient_durable_key = durable_key),
             (SELECT count(*) FROM encounters WHERE provider_durable_key = durable_key)
            ) AS encounter_rows
FROM faulty
