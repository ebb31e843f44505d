-- uses: merged_visits
SELECT department_key, count(*) AS closeable_encounters,
       count(*) FILTER (closed = 0) AS open_encounters
FROM merged_visits JOIN appointment_profiles USING (profile_key)
WHERE row_count = 1 AND status IN ('Completed', 'Arrived')
  AND visit_type NOT IN ('FINANCIAL NAVIGATOR', 'FINANCIAL NAVIGATOR TRANSFER')
  AND encounter_type NOT IN
      ('Hospital Encounter', 'Erroneous Encounter', 'Erroneous Telephone Encounter')
GROUP BY 1
