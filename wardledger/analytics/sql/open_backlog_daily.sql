-- uses: closeable_visits
SELECT department_key, backlog_date, count(*) AS open_visits,
       (backlog_date - min(visit_date))::INTEGER AS oldest_days
FROM (SELECT *, unnest(generate_series(visit_date, DATE '2019-03-31', INTERVAL 1 DAY))::DATE
                    AS backlog_date
      FROM closeable_visits)
WHERE closed = 0 OR (closed = 1 AND backlog_date < closed_date)
GROUP BY 1, 2
