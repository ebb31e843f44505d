SELECT * FROM billing_transactions
