WITH assigned AS (
    SELECT patient_durable_key, provider_durable_key, count(*) AS provider_encounters,
           (sum(count(*)) OVER patient)::BIGINT AS patient_encounters,
           count(*) OVER patient AS provider_count
    FROM encounters
    WHERE row_count = 1 AND encounter_key > 0
      AND patient_durable_key > 0 AND provider_durable_key > 0
    GROUP BY 1, 2
    WINDOW patient AS (PARTITION BY patient_durable_key)
    QUALIFY row_number() OVER (patient ORDER BY count(*) DESC, max(date_key) DESC NULLS LAST,
                                                provider_durable_key) = 1
)
SELECT *, count(*) OVER (PARTITION BY provider_durable_key) AS panel_size FROM assigned
