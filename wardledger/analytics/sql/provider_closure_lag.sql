-- uses: closeable_visits
SELECT provider_durable_key, count(*) AS closeable_visits,
       count(*) FILTER (closed = 0) AS open_visits, count(lag) AS timed_visits,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag NULLS LAST)[(9 * count(lag) + 9) // 10] AS p90_lag
FROM (SELECT *, if(closed = 1, closed_date - visit_date, NULL)::INTEGER AS lag
      FROM closeable_visits)
GROUP BY 1
