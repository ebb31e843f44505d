-- uses: area_departments
SELECT * FROM billing_transactions
WHERE department_key IN (SELECT department_key FROM area_departments)
  AND encounter_key IN (SELECT encounter_key FROM encounters)
