SELECT account_key, transaction_key, amount, if(account_key > 0, account_id, NULL) AS account_id
FROM billing_transactions LEFT JOIN accounts USING (account_key)
