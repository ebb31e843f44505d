-- uses: distinct_charges
-- Amounts are whole cents until the end.
WITH monthly AS (
    SELECT date_trunc('month', date_value)::DATE AS service_month,
           {'department': service_department_key, 'system': billing_system} AS unit,
           procedure_code AS code,
           coalesce(sum((amount::DECIMAL(38, 2) * 100)::HUGEINT), 0) AS cents,
           coalesce(sum(quantity), 0) AS units
    FROM distinct_charges JOIN dates ON date_key = service_date_key
    WHERE billing_system IN ('Professional', 'Hospital') GROUP BY ALL
), shifted AS (
    SELECT * REPLACE ((service_month + INTERVAL 1 MONTH)::DATE AS service_month) FROM monthly
), paired AS (
    SELECT coalesce(n.service_month, o.service_month) AS service_month,
           coalesce(n.unit, o.unit) AS unit,
           coalesce(o.cents, 0) AS a0, coalesce(n.cents, 0) AS a1, o.units AS q0, n.units AS q1,
           n.code IS NOT NULL AND n.units > 0 AND o.units > 0 AS continues
    FROM monthly n FULL JOIN shifted o ON n.service_month = o.service_month
        AND n.unit IS NOT DISTINCT FROM o.unit AND n.code = o.code
), steps AS (
    SELECT service_month, unit, sum(a0) AS old, sum(a1) AS new,
           sum(if(continues, a0, 0)) AS p, sum(if(continues, a1, 0)) AS c,
           sum(q0) FILTER (continues) AS all0, sum(q1) FILTER (continues) AS all1,
           coalesce(sign(p) * ((2 * abs(p) * all1 + all0) // (2 * all0)), 0) AS v,
           sum(if(continues, sign(a0) * ((2 * abs(a0) * q1 + q0) // (2 * q0)), 0)) AS m
    FROM paired GROUP BY 1, 2
)
SELECT service_month, unit.department AS service_department_key, unit.system AS billing_system,
       old::DECIMAL(36, 0) * 0.01 AS prior_amount, new::DECIMAL(36, 0) * 0.01 AS amount,
       (v - p)::DECIMAL(36, 0) * 0.01 AS volume_effect,
       (m - v)::DECIMAL(36, 0) * 0.01 AS mix_effect,
       (c - m)::DECIMAL(36, 0) * 0.01 AS price_effect,
       (new - old - c + p)::DECIMAL(36, 0) * 0.01 AS other_effect
FROM steps
WHERE service_month > (SELECT min(service_month) FROM monthly)
  AND service_month <= (SELECT max(service_month) FROM monthly)
