-- uses: account_ranking
SELECT grp.*, billing_system, account_key, account_amount, account_rank FROM account_ranking
