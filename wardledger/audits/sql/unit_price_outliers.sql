-- uses: distinct_charges
WITH priced AS (
    SELECT transaction_key, procedure_code,
           ((((amount * 200::HUGEINT)::HUGEINT + quantity) // (2 * quantity)) * 0.01)
               ::DECIMAL(18, 2) AS unit_price
    FROM distinct_charges WHERE amount > 0 AND quantity > 0
), usual AS (
    SELECT procedure_code, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price,
           count(*) AS code_charges
    FROM priced GROUP BY 1
)
SELECT *, if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN usual USING (procedure_code)
WHERE code_charges >= 5
  AND (unit_price > 5::HUGEINT * median_price OR 5::HUGEINT * unit_price < median_price)
