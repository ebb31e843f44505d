-- uses: ledger_charges
SELECT *, row_number() OVER (PARTITION BY service_department_key
                             ORDER BY amount DESC NULLS LAST,
                                      service_provider_durable_key NULLS LAST) AS provider_rank
FROM (SELECT service_department_key, service_provider_durable_key, sum(amount) AS amount
      FROM ledger_charges GROUP BY 1, 2)
