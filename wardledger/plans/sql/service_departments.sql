-- uses: area_departments
SELECT department_key, department_id, name,
       name || ' [' || left(department_id, 24) || ']' AS department,
       service_area_id, location_id, location_name,
       location_name || ' [' || left(location_id, 24) || ']' AS location
FROM area_departments WHERE id_type = 'department'
UNION ALL BY NAME
SELECT * EXCLUDE (id_type) REPLACE (left(department_id, 24) AS department_id),
       name AS department, location_name AS location
FROM departments WHERE department_key <= 0
