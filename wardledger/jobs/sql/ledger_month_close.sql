-- uses: distinct_transactions
WITH postings AS (
    SELECT department_key, billing_system, transaction_type AS kind, coalesce(amount, 0) AS amount,
           date_trunc('month', posted_at)::DATE AS posted_in,
           coalesce(date_value < posted_in, false) AS is_late
    FROM distinct_transactions LEFT JOIN dates ON date_key = service_date_key
    WHERE posted_at IS NOT NULL
), months AS (
    SELECT DISTINCT date_trunc('month', date_value)::DATE AS posting_month FROM dates
    WHERE posting_month <= (SELECT max(posted_in) FROM postings)
), so_far AS (
    SELECT *, if(posted_in = posting_month, amount, 0) AS moved
    FROM months JOIN postings ON posted_in <= posting_month
)
SELECT posting_month, department_key, billing_system,
       sum(if(posted_in < posting_month, amount, 0)) AS opening_balance,
       sum(if(kind = 'Charge' AND NOT is_late, moved, 0)) AS charges,
       sum(if(kind = 'Charge' AND is_late, moved, 0)) AS late_charges,
       sum(if(kind = 'Payment', moved, 0)) AS payments,
       sum(if(kind = 'Adjustment', moved, 0)) AS adjustments,
       sum(if(kind = 'Refund', moved, 0)) AS refunds,
       sum(if(kind IN ('Charge', 'Payment', 'Adjustment', 'Refund'), 0, moved)) AS other_amount,
       sum(amount) AS closing_balance
FROM so_far GROUP BY ALL
