-- uses: distinct_charges
WITH never_seen AS (
    SELECT encounter_key, arg_max(p.status, visit_key) AS status,
           count(DISTINCT visit_key) AS visit_count
    FROM visits LEFT JOIN appointment_profiles p USING (profile_key)
    WHERE encounter_key > 0
    GROUP BY 1
    HAVING count(*) = count(*)
        FILTER (p.status IN ('Canceled', 'HH Incomplete', 'No Show', 'Left without seen'))
)
SELECT never_seen.*, count(nullif(amount, 0)) AS charge_count, sum(amount) AS net_amount
FROM never_seen JOIN distinct_charges USING (encounter_key)
GROUP BY ALL HAVING net_amount > 0
