-- uses: distinct_charges
WITH RECURSIVE billed AS (
    SELECT encounter_key, account_key, sum(amount) AS amount
    FROM distinct_charges WHERE encounter_key > 0 AND account_key > 0 GROUP BY 1, 2
), reached (encounter_key, other) AS (
    SELECT encounter_key, encounter_key FROM billed
    UNION
    SELECT b.encounter_key, other
    FROM reached JOIN billed a USING (encounter_key) JOIN billed b USING (account_key)
    WHERE other < b.encounter_key
), members AS (
    SELECT encounter_key, min(other) AS case_key FROM reached GROUP BY 1
), cases AS (
    SELECT case_key, count(DISTINCT encounter_key) AS case_encounters,
           count(DISTINCT account_key) AS case_accounts, coalesce(sum(amount), 0) AS case_amount
    FROM members JOIN billed USING (encounter_key) GROUP BY 1
)
SELECT * FROM members JOIN cases USING (case_key)
