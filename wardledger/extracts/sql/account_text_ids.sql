SELECT account_key::VARCHAR AS account_key, left(account_id, 24) AS account_id FROM accounts
