WITH uses AS (
    SELECT 'encounters' AS table_name, column_name, key
    FROM encounters UNPIVOT INCLUDE NULLS (key FOR column_name IN
        (date_key, patient_durable_key, provider_durable_key, department_key))
    UNION ALL
    SELECT 'visits', column_name, key
    FROM visits UNPIVOT INCLUDE NULLS (key FOR column_name IN
        (date_key, patient_durable_key, provider_durable_key, department_key,
         encounter_key, profile_key))
    UNION ALL
    SELECT 'billing_transactions', column_name, key
    FROM billing_transactions UNPIVOT INCLUDE NULLS (key FOR column_name IN
        (encounter_key, service_date_key, patient_durable_key, service_provider_durable_key,
         billing_provider_durable_key, department_key, service_department_key, account_key))
), targets AS (
    SELECT kind, key, count(*) AS matches
    FROM (SELECT 'date_key' AS kind, date_key AS key FROM dates
          UNION ALL SELECT 'department_key', department_key FROM departments
          UNION ALL SELECT 'encounter_key', encounter_key FROM encounters
          UNION ALL SELECT 'profile_key', profile_key FROM appointment_profiles
          UNION ALL SELECT 'account_key', account_key FROM accounts
          UNION ALL SELECT 'patient_durable_key', durable_key FROM patients WHERE is_current = 1
          UNION ALL SELECT 'provider_durable_key', durable_key FROM providers WHERE is_current = 1)
    GROUP BY ALL
)
SELECT table_name, column_name,
       count(*) FILTER (u.key IS NULL) AS null_rows,
       count(*) FILTER (u.key < 1) AS placeholder_rows,
       count(*) FILTER (u.key > 0 AND matches IS NULL) AS unknown_rows,
       count(*) FILTER (u.key > 0 AND matches > 1) AS multiplied_rows,
       count(*) FILTER (u.key > 0 AND matches = 1) AS matched_rows
FROM uses u
LEFT JOIN targets t
  ON t.key = u.key AND kind = regexp_replace(column_name, '^(service|billing)_', '')
GROUP BY ALL
