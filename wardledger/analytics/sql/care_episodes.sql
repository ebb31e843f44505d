-- uses: ledger_charges
WITH gaps AS (
    SELECT patient_durable_key, date_value AS day,
           (SELECT sum(amount) FROM ledger_charges WHERE encounter_key = e.encounter_key) AS net,
           date_value - lag(date_value) OVER (PARTITION BY patient_durable_key ORDER BY date_value)
               AS gap
    FROM encounters e JOIN dates USING (date_key)
    WHERE row_count = 1 AND encounter_key > 0 AND patient_durable_key > 0
), numbered AS (
    SELECT *, (count(*) FILTER (gap IS NULL OR gap > 30)
               OVER (PARTITION BY patient_durable_key ORDER BY day))::INTEGER AS episode_number
    FROM gaps
)
SELECT patient_durable_key, episode_number, min(day) AS first_date, max(day) AS last_date,
       count(*) AS encounter_count, coalesce(sum(net), 0) AS amount
FROM numbered GROUP BY 1, 2
