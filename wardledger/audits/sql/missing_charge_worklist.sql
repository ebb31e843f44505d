-- uses: attended_visits, distinct_charges
SELECT visit_key, v.encounter_key, v.department_key, date_key,
       if(count(amount) = 0, 'never_charged', 'reversed') AS finding,
       count(amount) AS charge_count, coalesce(sum(amount), 0) AS net_amount
FROM attended_visits v
LEFT JOIN distinct_charges t ON t.encounter_key = v.encounter_key AND amount <> 0
                            AND billing_system IN ('Professional', 'Hospital')
WHERE v.encounter_key > 0
GROUP BY 1, 2, 3, 4 HAVING net_amount <= 0
