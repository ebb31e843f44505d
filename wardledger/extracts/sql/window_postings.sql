-- uses: report_scope
SELECT * FROM billing_transactions
SEMI JOIN report_scope ON service_date_key BETWEEN first_key AND last_key
