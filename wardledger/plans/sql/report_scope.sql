-- The default window as date keys.
SELECT max(date_key) FILTER (date_value = DATE '2019-01-01') AS first_key,
       max(date_key) FILTER (date_value = DATE '2019-02-01') AS last_key
FROM dates
