-- uses: contact_visits, appointment_statuses
SELECT *, no_shows / nullif(attended + left_unseen + no_shows, 0) AS no_show_rate
FROM (SELECT department_key, date_trunc('month', date_value)::DATE AS visit_month,
             count(*) AS appointment_count,
             count(*) FILTER (status_group = 1) AS attended,
             count(*) FILTER (status_group = 2) AS left_unseen,
             count(*) FILTER (status_group = 3) AS no_shows,
             count(*) FILTER (status_group = 4) AS scheduled,
             count(*) FILTER (status_group = 5) AS other_status
      FROM contact_visits JOIN dates USING (date_key) JOIN appointment_statuses USING (profile_key)
      GROUP BY 1, 2)
