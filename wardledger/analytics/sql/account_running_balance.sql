-- uses: distinct_transactions
SELECT transaction_key, account_key, posted_at, amount,
       row_number() OVER postings AS entry_number, sum(coalesce(amount, 0)) OVER postings AS balance
FROM distinct_transactions WHERE account_key > 0
WINDOW postings AS (PARTITION BY account_key ORDER BY posted_at NULLS LAST, transaction_key)
