-- uses: distinct_transactions
SELECT *, posted_at::DATE AS posting_date FROM distinct_transactions
