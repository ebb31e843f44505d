-- uses: merged_visits
SELECT * FROM merged_visits
