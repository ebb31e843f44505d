-- uses: report_rows
SELECT *, app_encounters / nullif(encounter_count, 0) AS app_encounter_share,
       app_amount::DOUBLE / nullif(total_amount, 0) AS app_amount_share
FROM (SELECT location, appt_provider_specialty,
             coalesce(sum(encounter_count), 0)::BIGINT AS encounter_count,
             coalesce(sum(encounter_count) FILTER (app_service_yn = 'Y'), 0)::BIGINT
                 AS app_encounters,
             coalesce(sum(total_amount), 0) AS total_amount,
             coalesce(sum(total_amount) FILTER (app_service_yn = 'Y'), 0) AS app_amount
      FROM report_rows GROUP BY 1, 2)
