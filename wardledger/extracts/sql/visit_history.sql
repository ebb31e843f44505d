SELECT * FROM visit_updates UNION ALL BY NAME SELECT * FROM visits
