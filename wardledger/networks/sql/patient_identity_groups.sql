WITH RECURSIVE numbered AS (
    SELECT DISTINCT durable_key, mrn FROM patients
    WHERE durable_key > 0 AND mrn <> '' AND NOT starts_with(mrn, '*')
), reached (durable_key, other) AS (
    SELECT durable_key, durable_key FROM patients WHERE durable_key > 0
    UNION
    SELECT b.durable_key, other
    FROM reached JOIN numbered a USING (durable_key) JOIN numbered b USING (mrn)
    WHERE other < b.durable_key
)
SELECT *, count(*) OVER (PARTITION BY group_key) AS group_size
FROM (SELECT durable_key, min(other) AS group_key FROM reached GROUP BY 1)
