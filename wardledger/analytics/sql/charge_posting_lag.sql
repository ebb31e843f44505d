-- uses: ledger_charges
SELECT department_key, date_trunc('month', date_value)::DATE AS service_month,
       count(*) AS charge_rows, avg(lag) AS mean_lag,
       list_sort(list(lag))[(count(*) + 1) // 2] AS median_lag,
       list_sort(list(lag))[(9 * count(*) + 9) // 10] AS p90_lag,
       coalesce(sum(t.amount), 0) AS amount,
       coalesce(sum(t.amount) FILTER (posted_at::DATE > last_day(date_value)), 0) AS late_amount
FROM (SELECT *, (posted_at::DATE - date_value)::INTEGER AS lag
      FROM ledger_charges JOIN dates ON date_key = service_date_key
      WHERE posted_at IS NOT NULL) t
GROUP BY 1, 2
