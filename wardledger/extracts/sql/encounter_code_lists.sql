-- uses: ledger_charges
SELECT encounter_key,
       string_agg(procedure_code, ', ' ORDER BY net DESC NULLS LAST, procedure_code)
           FILTER (units <> 0) AS codes
FROM (SELECT encounter_key, procedure_code, sum(amount) AS net, sum(quantity) AS units
      FROM ledger_charges GROUP BY 1, 2)
GROUP BY 1
