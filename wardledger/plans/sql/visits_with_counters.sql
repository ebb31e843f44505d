-- uses: eligible_visits, appointment_statuses
SELECT *,
       if(closed IS NULL, 'N/A', if(closed = 1, 'Y', 'N')) AS closed_yn,
       attended AS encounter_count,
       if(encounter_type = 'Hospital Encounter', 0, attended) AS closeable_encounters,
       if(closed = 0, closeable_encounters, 0) AS open_encounters
FROM eligible_visits JOIN appointment_statuses USING (profile_key)
