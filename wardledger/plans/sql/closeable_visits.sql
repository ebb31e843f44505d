-- uses: attended_visits
SELECT v.*, seen.date_value AS visit_date, done.date_value AS closed_date
FROM attended_visits v
LEFT JOIN dates seen ON seen.date_key = v.date_key
LEFT JOIN dates done ON done.date_key = v.closed_date_key
WHERE encounter_type <> 'Hospital Encounter'
