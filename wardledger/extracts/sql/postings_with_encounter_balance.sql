SELECT transaction_key, encounter_key, amount,
       sum(amount) OVER (PARTITION BY encounter_key) AS balance
FROM billing_transactions WHERE encounter_key > 0
