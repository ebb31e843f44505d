-- uses: contact_visits
SELECT DISTINCT contact_visits.*
FROM contact_visits JOIN appointment_profiles USING (profile_key)
WHERE status IN ('Completed', 'Arrived')
