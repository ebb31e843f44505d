SELECT transaction_key,
       CASE transaction_type WHEN 'Charge' THEN if(amount < 0, 'reversed', 'billed')
                             WHEN 'Payment' THEN 'cash'
                             WHEN 'Refund' THEN 'cash'
                             WHEN 'Adjustment' THEN 'written off'
                             ELSE transaction_type END AS effect,
       amount
FROM billing_transactions
