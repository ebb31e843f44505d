SELECT * FROM departments WHERE service_area_id = '10'
