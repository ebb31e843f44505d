-- uses: contact_visits, report_scope
SELECT * FROM contact_visits SEMI JOIN report_scope ON date_key BETWEEN first_key AND last_key
