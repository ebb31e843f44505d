-- uses: grouped_detail
SELECT *, row_number() OVER (PARTITION BY grp, billing_system
                             ORDER BY account_amount DESC NULLS LAST, account_key NULLS LAST
                            )::INTEGER AS account_rank
FROM (SELECT grp, billing_system, account_key, sum(amount) AS account_amount
      FROM grouped_detail GROUP BY ALL)
