-- uses: report_scope
SELECT table_name, count(*) AS window_rows, min(date_key) AS first_date_key,
       max(date_key) AS last_date_key
FROM (SELECT 'encounters' AS table_name, date_key FROM encounters
      UNION ALL SELECT 'visits', date_key FROM visits
      UNION ALL SELECT 'billing_transactions', service_date_key FROM billing_transactions)
SEMI JOIN report_scope ON date_key BETWEEN first_key AND last_key
GROUP BY 1
