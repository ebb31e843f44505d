-- uses: charge_detail, ranked_accounts
SELECT * FROM charge_detail
NATURAL LEFT JOIN (SELECT * EXCLUDE (account_amount, account_rank)
                            RENAME (account_key AS primary_account_key)
                   FROM ranked_accounts WHERE account_rank = 1)
