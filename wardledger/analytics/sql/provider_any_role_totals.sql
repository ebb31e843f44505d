-- uses: report_rows
SELECT provider,
       coalesce(sum(encounter_count) FILTER (provider = appt_provider), 0)::BIGINT
           AS encounter_count,
       coalesce(sum(open_encounters) FILTER (provider = appt_provider), 0)::BIGINT
           AS open_encounters,
       coalesce(sum(total_amount) FILTER (provider = appt_provider), 0) AS appt_amount,
       coalesce(sum(total_amount) FILTER (provider = service_provider), 0) AS service_amount,
       coalesce(sum(total_amount) FILTER (provider = billing_provider), 0) AS billing_amount,
       count(*) AS any_role_rows, coalesce(sum(total_amount), 0) AS any_role_amount
FROM (SELECT *,
             unnest(list_distinct([appt_provider, service_provider, billing_provider])) AS provider
      FROM report_rows)
GROUP BY 1
