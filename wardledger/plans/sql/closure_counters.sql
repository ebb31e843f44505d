-- uses: visits_with_counters
SELECT visit_key, encounter_key, closed_yn, encounter_count, closeable_encounters, open_encounters
FROM visits_with_counters
