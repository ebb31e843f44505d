-- uses: ledger_charges
WITH dated AS (
    SELECT service_department_key, date_value AS service_date, amount
    FROM ledger_charges JOIN dates ON date_key = service_date_key
    WHERE service_department_key IS NOT NULL
), every_day AS (
    SELECT service_department_key,
           unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))::DATE
               AS service_date
    FROM dated GROUP BY 1
), series AS (
    SELECT service_department_key, service_date, count(nullif(amount, 0)) AS charge_count,
           coalesce(sum(amount), 0) AS amount
    FROM every_day NATURAL LEFT JOIN dated GROUP BY 1, 2
)
SELECT *, sum(amount) OVER (in_order RANGE INTERVAL 6 DAY PRECEDING) AS week_amount,
       sum(amount) OVER (PARTITION BY service_department_key, last_day(service_date)
                         ORDER BY service_date) AS month_to_date,
       lag(amount, 7) OVER in_order AS amount_week_before
FROM series
WINDOW in_order AS (PARTITION BY service_department_key ORDER BY service_date)
