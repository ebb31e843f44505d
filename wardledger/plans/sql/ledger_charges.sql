SELECT * FROM billing_transactions WHERE transaction_type = 'Charge'
