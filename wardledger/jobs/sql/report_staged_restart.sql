-- uses: appointment_statuses, service_departments, places_of_service, current_providers
-- uses: charge_detail, ranked_accounts, charge_summary, eligible_visits, non_visit_encounters
-- uses: encounter_charge_report
SELECT 'appointment_statuses' AS stage, count(*) AS stored_rows FROM appointment_statuses
UNION ALL SELECT 'service_departments', count(*) FROM service_departments
UNION ALL SELECT 'places_of_service', count(*) FROM places_of_service
UNION ALL SELECT 'current_providers', count(*) FROM current_providers
UNION ALL SELECT 'charge_detail', count(*) FROM charge_detail
UNION ALL SELECT 'ranked_accounts', count(*) FROM ranked_accounts
UNION ALL SELECT 'charge_summary', count(*) FROM charge_summary
UNION ALL SELECT 'eligible_visits', count(*) FROM eligible_visits
UNION ALL SELECT 'non_visit_encounters', count(*) FROM non_visit_encounters
UNION ALL SELECT 'encounter_charge_report', count(*) FROM encounter_charge_report
