-- uses: report_rows
SELECT record_type, count(*) AS report_rows, sum(appointment_count)::BIGINT AS appointment_count,
       coalesce(sum(total_amount), 0) AS total_amount
FROM report_rows GROUP BY 1
