-- uses: service_departments
SELECT department_key, department, department_id, location, location_id FROM service_departments
