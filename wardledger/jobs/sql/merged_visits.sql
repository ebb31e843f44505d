SELECT * EXCLUDE (changed_at, operation)
FROM (SELECT * FROM (FROM visits UNION ALL BY NAME FROM visit_updates)
      QUALIFY row_number() OVER (PARTITION BY visit_key ORDER BY update_key DESC NULLS LAST) = 1)
WHERE operation IS DISTINCT FROM 'delete'
